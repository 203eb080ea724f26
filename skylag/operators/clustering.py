"""k-means clustering on numeric columns."""

import itertools
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit

from skylag.scratch import materialize

_MAX_ITERATIONS = 1000
_MAX_STARTS = 100

# Above this magnitude, all features are scaled down uniformly so their squares do not overflow.
_MAX_COORDINATE = 1e150


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], clusters: int, num_runs: int = 3
) -> DataFrame:
    """Add `cluster_no` from the lowest-cost of `num_runs` k-means models, each run to convergence.

    The result has fewer than `clusters` clusters only if there are fewer distinct points. Runs
    that end with an empty cluster are discarded and do not count towards `num_runs`.
    """
    abs_values = array(*map(F.abs, feature_cols))
    materialized = materialize(df, largest=F.max(array_max(abs_values)))
    points = materialized.rows
    scale = max(1, (materialized.metrics["largest"] or 0) / _MAX_COORDINATE)
    k = points.select(*feature_cols).distinct().limit(clusters).count()
    if k < 2:
        return points.withColumn("cluster_no", lit(0))

    scaled_features = array(*(col(name) / scale for name in feature_cols))
    features_df = points.withColumn("features", array_to_vector(scaled_features))
    kmeans = KMeans(k=k, tol=0.0, maxIter=_MAX_ITERATIONS, predictionCol="cluster_no")
    models = (
        kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(_MAX_STARTS)
    )
    valid_models = (
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == k
    )
    best_model = min(
        itertools.islice(valid_models, num_runs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
