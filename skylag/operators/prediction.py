"""Linear and logistic models over categorical features.

Rows with identical features are aggregated into one weighted group. Training and scoring run on
the timetable's few distinct feature combinations, and the scores are joined back to the flights.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    stack,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from skylag.operators.joins import lookup_join
from skylag.scratch import Materialized, materialize

log = logging.getLogger(__name__)

_HASH_BUCKETS = 1 << 16
_OPTIMISER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 500,
    "tol": 1e-5,
}


@dataclass(frozen=True)
class CategoricalModel:
    """A model with one coefficient per feature value and an L2 (ridge) `penalty`.

    A feature is a combination of one or more columns. Feature hashing avoids building a
    vocabulary and tolerates unseen values. The model is trained on rows where `is_known` is
    true, predicts the others, and is saved at `path`.
    """

    features: Mapping[str, Sequence[Column | str]]
    penalty: float
    path: str

    def predict_mean(self, df: DataFrame, label: Column, weight: Column) -> DataFrame:
        """Fit a weighted linear regression and return unlabeled rows with a `prediction`."""
        groups = self._cells(df, label, weight)
        mean = groups.metrics["mean"] or 0.0
        stddev = math.sqrt(
            max(0.0, (groups.metrics["mean_square"] or 0.0) - mean * mean)
        )
        if not 0 < stddev < math.inf:
            return self._predict_all(df, mean)
        # Compensate for LinearRegression dividing its penalty by the label's standard deviation.
        reg_param = self.penalty * stddev / groups.metrics["known"]
        scored = self._scored(
            LinearRegression(regParam=reg_param, **_OPTIMISER_PARAMS),
            groups.rows,
            groups,
        )
        return self._looked_up(df, scored, col("prediction"))

    def predict_chance(self, df: DataFrame, event: Column) -> DataFrame:
        """Return unlabeled rows with the probability of `event` as `prediction`."""
        groups = self._cells(df, event.cast("double"), lit(1))
        event_rate = groups.metrics["mean"] or 0.0
        train_count = groups.metrics["known"] or 0
        if event_rate in (0.0, 1.0):
            return self._predict_all(
                df, (event_rate * train_count + 1) / (train_count + 2)
            )
        positives = col("weight") * col("label")
        outcomes = stack(
            lit(2), lit(1.0), positives, lit(0.0), col("weight") - positives
        )
        examples = groups.rows.select(*self._names(), outcomes.alias("label", "weight"))
        estimator = LogisticRegression(
            regParam=self.penalty / train_count, **_OPTIMISER_PARAMS
        )
        probability = vector_to_array("probability")[1]
        return self._looked_up(
            df, self._scored(estimator, examples, groups), probability
        )

    def _names(self) -> list[str]:
        return [f"feature_{name}" for name in self.features]

    def _with_features(self, df: DataFrame) -> DataFrame:
        hashes = (xxhash64(*columns) for columns in self.features.values())
        return df.withColumns(dict(zip(self._names(), hashes, strict=True)))

    def _cells(self, df: DataFrame, label: Column, weight: Column) -> Materialized:
        train_weight = when(col("is_known"), weight).otherwise(0)
        mean = try_divide(
            F.sum(when(col("is_known"), weight * label)), F.sum(train_weight)
        )
        weighted_label = col("label") * col("weight")
        return materialize(
            self._with_features(df)
            .groupBy(*self._names())
            .agg(mean.alias("label"), F.sum(train_weight).alias("weight")),
            known=F.sum("weight"),
            mean=try_divide(F.sum(weighted_label), F.sum("weight")),
            mean_square=try_divide(
                F.sum(weighted_label * col("label")), F.sum("weight")
            ),
        )

    def _scored(
        self, estimator: Estimator, examples: DataFrame, groups: Materialized
    ) -> DataFrame:
        names = self._names()
        hasher = FeatureHasher(
            numFeatures=_HASH_BUCKETS,
            inputCols=names,
            categoricalCols=names,
            outputCol="features",
        )
        model = estimator.fit(hasher.transform(examples.where(col("weight") > 0)))
        if model.summary.totalIterations >= _OPTIMISER_PARAMS["maxIter"]:
            log.warning("the model at %s did not converge", self.path)
        model.save(self.path)
        # Reload the model to drop the training summary, which cannot be serialized to executors.
        return type(model).load(self.path).transform(hasher.transform(groups.rows))

    def _looked_up(self, df: DataFrame, scored: DataFrame, score: Column) -> DataFrame:
        scores = materialize(scored.select(*self._names(), score.alias("prediction")))
        unlabeled = self._with_features(df.where(~col("is_known")))
        return lookup_join(unlabeled, scores, self._names()).select(
            *df.columns, "prediction"
        )

    @staticmethod
    def _predict_all(df: DataFrame, prediction: float) -> DataFrame:
        return df.where(~col("is_known")).withColumn("prediction", lit(prediction))


def compute_ranking_metrics(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with `row_count`, `event_share`, `mean_score` and the exact ROC AUC.

    Rows are aggregated by score first, so scores should be rounded to a few decimals.
    """
    counts = df.groupBy(score_col).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    positives = col("hits")
    negatives = col("misses")
    negatives_below = F.sum(negatives).over(Window.orderBy(score_col)) - negatives / 2
    total = F.sum(positives + negatives)
    return counts.withColumn("outranked", negatives_below).agg(
        zeroifnull(total).alias("row_count"),
        try_divide(F.sum(positives), total).alias("event_share"),
        try_divide(F.sum((positives + negatives) * col(score_col)), total).alias(
            "mean_score"
        ),
        try_divide(
            F.sum(positives * col("outranked")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("area_under_roc"),
    )
