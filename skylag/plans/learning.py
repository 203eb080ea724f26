"""Delay models: prediction with a time-based train/test split, and delay attribution."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, month, sqrt, when

from skylag.files import SharedPath
from skylag.functions.times import hour_of, iso_weekday
from skylag.operators.clustering import with_clusters
from skylag.operators.effects import fit_two_way_effects
from skylag.operators.fields import scheduled_departure, parse_flights
from skylag.operators.prediction import CategoricalModel, compute_ranking_metrics
from skylag.schema import LATE_THRESHOLD_MINUTES
from skylag.scratch import materialize, new_scratch_path
from skylag.sources.tables import read_table

log = logging.getLogger(__name__)

CODE_COLUMNS = ["unique_carrier", "flight_num", "origin", "dest"]

# Models are trained on flights before this date and tested on the rest.
FIRST_TEST_DAY = date(2009, 1, 1)

EFFECT_PENALTY = 10.0
AIRPORT_CLUSTERS = 4

# Inclusive range of scheduled departure hours for each part of the day.
DAY_PARTS = {
    "morning_delay": (0, 11),
    "afternoon_delay": (12, 16),
    "evening_delay": (17, 23),
}


def _prepare_examples(
    flights: DataFrame, required: list[str], first_test_day: date
) -> DataFrame:
    """Parse flights and flag training rows as `is_known`. Valid dates sort correctly as strings."""
    flagged = flights.withColumn("is_known", col("flight_date") < str(first_test_day))
    return parse_flights(
        flagged, ["flight_date", *required], [*CODE_COLUMNS, "is_known"]
    )


def _write_quality_report(
    spark: SparkSession, output_dir: str, metrics: dict[str, float | None]
) -> None:
    log.info("quality on the later flights: %s", metrics)
    SharedPath(spark, f"{output_dir}/quality.json").create_json(metrics)


def _rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def learn_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
    outlier_minutes: float = 120.0,
) -> DataFrame:
    """Predict arrival delays for the test set using information available at departure.

    The model learns the in-flight change in delay by carrier and route. Its RMSE and that of a
    no-change baseline are logged and written to `quality.json`. Training uses unclipped targets
    with Huber weights: flights whose delay changes by more than `outlier_minutes` are downweighted
    proportionally, which limits the influence of corrupt delay values.
    """
    output_dir = output_dir or new_scratch_path(spark, "arrival-model")
    flights = read_table(spark, data_dir, "flights")
    examples = _prepare_examples(flights, ["dep_delay", "arr_delay"], first_test_day)
    features = {
        "carrier": ["unique_carrier"],
        "origin": ["origin"],
        "dest": ["dest"],
        "route": ["origin", "dest"],
    }
    model = CategoricalModel(features, penalty=20.0, path=f"{output_dir}/model")
    delay_change = col("arr_delay") - col("dep_delay")
    weight = 1 / greatest(F.abs(delay_change) / outlier_minutes, lit(1))
    predicted = col("dep_delay") + F.round("prediction", 2)
    predictions = materialize(
        model.predict_mean(examples, delay_change, weight).select(
            "flight_date",
            *CODE_COLUMNS,
            "dep_delay",
            "arr_delay",
            predicted.alias("predicted_delay"),
        ),
        f"{output_dir}/predictions",
        rmse=_rmse(col("arr_delay") - col("predicted_delay")),
        rmse_without_model=_rmse(delay_change),
    )
    _write_quality_report(
        spark, output_dir, {"row_count": predictions.row_count, **predictions.metrics}
    )
    return predictions.rows


def learn_late_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Predict the probability that each test flight departs at least 15 minutes late.

    Only schedule features are used. Ranking and calibration metrics are logged and written to
    `quality.json`.
    """
    output_dir = output_dir or new_scratch_path(spark, "risk-model")
    flights = read_table(spark, data_dir, "flights")
    examples = _prepare_examples(flights, ["crs_dep_time", "dep_delay"], first_test_day)
    features = {
        "carrier": ["unique_carrier"],
        "origin": ["origin"],
        "station": ["origin", "unique_carrier"],
        "hour": [hour_of(col("crs_dep_time"))],
        "weekday": [iso_weekday(col("flight_date"))],
        "month": [month("flight_date")],
    }
    is_late = col("dep_delay") >= LATE_THRESHOLD_MINUTES
    model = CategoricalModel(features, penalty=10.0, path=f"{output_dir}/model")
    risk_scores = model.predict_chance(examples, is_late).select(
        scheduled_departure(),
        *CODE_COLUMNS,
        is_late.alias("is_late"),
        F.round("prediction", 4).alias("late_risk"),
    )
    predictions = materialize(risk_scores, f"{output_dir}/predictions").rows
    metrics = compute_ranking_metrics(predictions, "late_risk", "is_late").first()
    _write_quality_report(spark, output_dir, metrics.asDict())
    return predictions


def learn_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each carrier and each origin on departure delay, in minutes."""
    flights = read_table(spark, data_dir, "flights")
    delays = parse_flights(flights, ["unique_carrier", "origin", "dep_delay"])
    observations = delays.withColumnRenamed("unique_carrier", "carrier")
    effects = fit_two_way_effects(
        observations, "carrier", "origin", "dep_delay", EFFECT_PENALTY
    )
    return effects.withColumnRenamed("row_count", "flight_count")


def learn_airport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by mean morning, afternoon and evening departure delay."""
    flights = read_table(spark, data_dir, "flights")
    hour = hour_of(col("crs_dep_time"))
    mean_delays = (
        avg(when(hour.between(*hour_range), col("dep_delay"))).alias(day_part)
        for day_part, hour_range in DAY_PARTS.items()
    )
    delays = parse_flights(flights, ["origin", "crs_dep_time", "dep_delay"])
    profiles = delays.groupBy("origin").agg(*mean_delays).dropna()
    return with_clusters(profiles, list(DAY_PARTS), AIRPORT_CLUSTERS)
