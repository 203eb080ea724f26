"""Validate the models against closed-form solutions and holdout flights."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from skylag.operators.clustering import with_clusters
from skylag.operators.effects import fit_two_way_effects
from skylag.plans import booking, learning
from skylag.plans.common_sql import FLIGHTS, all_not_null
from tests.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
)
from tests.made_up import flight, create_df, write_tables

CODE_COLUMNS = "unique_carrier, flight_num, origin, dest"
HOLDOUT_FLIGHTS = f"{FLIGHTS} WHERE flight_day >= DATE '2009-01-01'"


def read_quality_report(model_dir):
    return json.loads((model_dir / "quality.json").read_text())


def test_arrival_delay_is_predicted_for_every_holdout_flight(spark, data_dir, tmp_path):
    predictions_df = learning.learn_arrival_delay(spark, data_dir, str(tmp_path))
    sql = f"""
        SELECT flight_day AS flight_date, {CODE_COLUMNS}, dep AS dep_delay, arr AS arr_delay
        FROM {HOLDOUT_FLIGHTS} AND {all_not_null("dep, arr")}"""
    assert_matches_sql(predictions_df.drop("predicted_delay"), sql, data_dir)
    pdf = predictions_df.toPandas()
    assert np.isfinite(pdf.predicted_delay).all()
    if len(pdf) >= 2000:
        rmse = np.sqrt(np.mean((pdf.arr_delay - pdf.predicted_delay) ** 2))
        assert rmse <= 0.95 * np.sqrt(np.mean((pdf.arr_delay - pdf.dep_delay) ** 2))
        assert read_quality_report(tmp_path)["rmse"] == pytest.approx(rmse)


def test_late_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, data_dir, tmp_path
):
    predictions_df = learning.learn_late_risk(spark, data_dir, str(tmp_path))
    sql = (
        f"SELECT sched_dep, {CODE_COLUMNS}, dep >= 15 AS is_late FROM {HOLDOUT_FLIGHTS}"
    )
    assert_matches_sql(
        predictions_df.drop("late_risk"),
        f"{sql} AND {all_not_null('sched_dep, dep')}",
        data_dir,
    )
    pdf = predictions_df.toPandas()
    assert pdf.late_risk.between(0, 1).all()
    if len(pdf) >= 2000:
        risk_scores = pdf.late_risk.to_numpy()
        pairwise_diffs = np.subtract.outer(
            risk_scores[pdf.is_late], risk_scores[~pdf.is_late]
        )
        auc = (np.sign(pairwise_diffs).mean() + 1) / 2
        assert auc >= 0.62
        assert pdf.late_risk.mean() == pytest.approx(pdf.is_late.mean(), abs=0.05)
        assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(auc)


@pytest.mark.parametrize(
    ("job", "outcome", "prediction"),
    [
        (learning.learn_arrival_delay, "arr_delay", "predicted_delay"),
        (learning.learn_late_risk, "dep_delay", "late_risk"),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, dirty_dir, tmp_path, job, outcome, prediction
):
    def perturb_label(row):
        should_perturb = (row["flight_date"] or "") >= "2009" and row[outcome] in (
            "-3",
            "0",
            "5",
        )
        return row | {outcome: "600", "arr_time": "0001"} if should_perturb else row

    flights = pq.read_table(Path(dirty_dir, "flights.parquet")).to_pylist()
    perturbed_dir = write_tables(
        tmp_path, flights=[perturb_label(row) for row in flights]
    )
    before, after = (
        collect_sorted_rows(job(spark, path), prediction)
        for path in (dirty_dir, perturbed_dir)
    )
    assert len(set(before)) > 1
    assert before == after


def test_models_handle_single_training_row(spark, tmp_path):
    holdout_flight = flight(flight_date="2009-01-01", origin=None, unique_carrier="new")
    input_dir = write_tables(tmp_path, flights=[flight(), holdout_flight])
    assert collect_sorted_rows(
        learning.learn_arrival_delay(spark, input_dir), "predicted_delay"
    ) == [(-3.0,)]
    assert collect_sorted_rows(
        learning.learn_late_risk(spark, input_dir), "late_risk"
    ) == [(0.3333,)]


def test_effects_solve_normal_equations(spark, data_dir):
    sql = f"SELECT unique_carrier AS carrier, origin, dep FROM {FLIGHTS}"
    pdf = run_sql(sql, data_dir).to_pandas().dropna()
    design_matrix = pd.get_dummies(
        pdf[["carrier", "origin"]], prefix_sep=" ", dtype=float
    )
    x = design_matrix.to_numpy(float)
    y = (pdf.dep - pdf.dep.mean()).to_numpy()
    expected_effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)

    result_rows = learning.learn_delay_effects(spark, data_dir).collect()
    effects = {f"{row.factor} {row.code}": row.effect for row in result_rows}
    assert effects == pytest.approx(
        dict(zip(design_matrix.columns, expected_effects, strict=True)), abs=1e-8
    )
    assert {
        f"{row.factor} {row.code}": row.flight_count for row in result_rows
    } == dict(design_matrix.sum())


def test_iterative_effects_solver_matches_dense_solver(spark):
    df = spark.range(500).selectExpr(
        "string(id % 7 % 4) AS carrier",
        "string(id * id % 11) AS origin",
        "id % 13 / 2 AS delay",
    )
    dense_rows, iterative_rows = (
        collect_sorted_rows(
            fit_two_way_effects(df, "carrier", "origin", "delay", 10, dense_limit)
        )
        for dense_limit in (4, 3)
    )
    assert [row[:3] for row in iterative_rows] == [row[:3] for row in dense_rows]
    assert [row[3] for row in iterative_rows] == pytest.approx(
        [row[3] for row in dense_rows], abs=1e-10
    )


def test_every_airport_is_assigned_to_nearest_centroid(spark, data_dir):
    clusters_df = learning.learn_airport_clusters(spark, data_dir)
    sql = f"""
        SELECT origin, avg(dep) FILTER (dep_minute < 720) AS morning_delay,
            avg(dep) FILTER (dep_minute BETWEEN 720 AND 1019) AS afternoon_delay,
            avg(dep) FILTER (dep_minute >= 1020) AS evening_delay
        FROM {FLIGHTS} WHERE origin IS NOT NULL GROUP BY origin
        HAVING morning_delay + afternoon_delay + evening_delay IS NOT NULL"""
    assert_matches_sql(clusters_df.drop("cluster_no"), sql, data_dir)
    features = clusters_df.drop("origin").toPandas().set_index("cluster_no")
    if len(features):
        centroids = features.groupby("cluster_no").mean()
        squared_distances = (
            (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3]
        assert list(squared_distances.argmin(axis=1)) == list(features.index)
        assert (
            squared_distances.min(axis=1).sum()
            <= 0.6 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


@pytest.mark.parametrize("points", [[1.0, 1.0], [1.0, 1.0, 1.0, 2.0, 9.0]])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, points):
    points_df = create_df(spark, [(point,) for point in points], "x double")
    cluster_by_point = dict(
        collect_sorted_rows(with_clusters(points_df, ["x"], clusters=4))
    )
    assert sorted(cluster_by_point.values()) == list(range(len(set(points))))


def test_recommendation_uses_only_historical_delays(spark, tmp_path):
    def make_flights(day, **delays):
        return [
            flight(flight_date=day, unique_carrier=c, arr_delay=d)
            for c, d in delays.items()
        ]

    history = make_flights("2008-03-31", usually_good="-5", usually_bad="40") * 20
    first_legs = make_flights("2008-04-03", usually_good="NA", usually_bad="-500")
    second_leg = flight(
        origin="ATL", dest="LAX", flight_date="2008-04-05", crs_dep_time="1500"
    )
    requested_at = datetime(2008, 4, 1)
    requests = [
        (i, requested_at, "BOS", "ATL", dest, date(2008, 4, 3))
        for i, dest in enumerate(["LAX", "?"])
    ]
    input_dir = write_tables(
        tmp_path,
        flights=[*history, *first_legs, second_leg],
        itinerary_requests=requests,
    )
    recommendations_df = booking.learn_itinerary_choice(spark, input_dir)
    assert collect_sorted_rows(
        recommendations_df, "request_id", "status", "flight_1", "flight_2"
    ) == [
        (0, "found", "usually_good 100", "Q0 100"),
        (1, "no_second_leg", None, None),
    ]


def test_every_request_gets_one_recommendation(spark, data_dir):
    request_ids_df = booking.learn_itinerary_choice(spark, data_dir).select(
        "request_id"
    )
    assert_matches_sql(
        request_ids_df, "SELECT request_id FROM itinerary_requests", data_dir
    )


def test_backtest_matches_reference_implementation(spark, dirty_dir):
    sql = f"""
        SELECT flight_day, dep_minute // 60 AS hour, dep_minute, {CODE_COLUMNS}, arr FROM {FLIGHTS}
        WHERE {all_not_null(f"sched_dep, {CODE_COLUMNS}")}"""
    flights = [SimpleNamespace(**row) for row in run_sql(sql, dirty_dir).to_pylist()]

    def compute_sort_key(candidate, trip_month):
        history = [
            row
            for row in flights
            if row.flight_day < trip_month and row.arr is not None
        ]
        estimate = 0.0
        for group_cols in (["hour"], ["unique_carrier"], ["origin", "dest"]):
            get_group_key = attrgetter(*group_cols)
            history = [
                row for row in history if get_group_key(row) == get_group_key(candidate)
            ]
            estimate = (sum(row.arr for row in history) + 50 * estimate) / (
                len(history) + 50
            )
        tiebreakers = (
            candidate.dep_minute,
            candidate.unique_carrier,
            candidate.flight_num,
        )
        return estimate, *tiebreakers, candidate.arr is not None, candidate.arr

    requested_legs = set()
    requests_sql = "SELECT origin, via, dest, travel_date FROM itinerary_requests"
    for origin, via, dest, day in fetch_sql_rows(
        f"{requests_sql} WHERE year(travel_date) < 9999", dirty_dir
    ):
        requested_legs.add((origin, via, day, range(0, 721), day.replace(day=1)))
        requested_legs.add(
            (via, dest, day + timedelta(2), range(720, 1440), day.replace(day=1))
        )
    metrics_by_month = defaultdict(list)
    for origin, dest, day, departure_window, trip_month in requested_legs:
        scored_candidates = [
            compute_sort_key(row, trip_month)
            for row in flights
            if (row.origin, row.dest, row.flight_day) == (origin, dest, day)
            and row.dep_minute in departure_window
        ]
        delays = [delay for *_, delay in scored_candidates if delay is not None]
        if len(delays) > 1 and (best := min(scored_candidates))[-1] is not None:
            metrics_by_month[day.replace(day=1)].append(
                (best[0], best[-1], np.mean(delays), min(delays))
            )

    result_rows = collect_sorted_rows(
        booking.itinerary_choice_backtest(spark, dirty_dir)
    )
    assert len(result_rows) == len(metrics_by_month) > 1
    for month, *metrics in result_rows:
        assert metrics == pytest.approx(
            [len(metrics_by_month[month]), *np.mean(metrics_by_month[month], axis=0)]
        )


def test_recommendations_outperform_random_baseline(spark, sample_dir):
    larger_data_dir = str(Path(sample_dir).with_name("sf0.1"))
    monthly_metrics = booking.itinerary_choice_backtest(
        spark, larger_data_dir
    ).toPandas()
    hindsight_delay, recommended_delay, random_delay = (
        np.average(
            monthly_metrics[f"{strategy}_delay"], weights=monthly_metrics.choice_count
        )
        for strategy in ("hindsight", "recommended", "random")
    )
    assert hindsight_delay < recommended_delay < random_delay - 1
