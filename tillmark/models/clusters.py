"""K-means customer clustering, for comparison with the rule-based segments."""

import sys
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, desc, lit, row_number

from tillmark.operators.joins import materialize_summary, with_summary
from tillmark.workspace import materialize

# Log-transform the features so that the few largest customers don't form their own clusters. Spend
# that has overflowed to infinity is capped at the largest finite double.
_FEATURE_EXPRS = {
    "r": "log1p(recency)",
    "f": "log1p(frequency)",
    "m": f"log1p(least(monetary, {sys.float_info.max}D))",
}
_SCALED_FEATURE_COLUMNS = [f"{name}_z" for name in _FEATURE_EXPRS]

_MAX_ITERATIONS = 100
_MIN_TASKS = 4
_POINTS_PER_TASK = 500_000


class Clustering(NamedTuple):
    """Customer features and `cluster_no`, plus the centroids and scaling to assign new customers.

    The `converged` column of `centres` records whether k-means converged.
    """

    customers: DataFrame
    centres: DataFrame
    scaling: DataFrame


def cluster_customers(
    master: DataFrame, num_clusters: int = 9, seed: int = 0
) -> Clustering:
    """Cluster customers with a non-null recency using k-means on standardised log RFM values.

    Clusters are numbered in descending order of spend. Fewer than `num_clusters` are returned if
    there are too few distinct points.
    """
    eligible = master.where("recency IS NOT NULL")
    scaling = materialize_summary(
        eligible.selectExpr(
            "count(*) AS customers",
            "count_if(monetary = double('inf')) AS overflowed_customers",
            *[f"avg({expr}) AS {name}_mean" for name, expr in _FEATURE_EXPRS.items()],
            *[
                f"{_deviation(expr)} AS {name}_deviation"
                for name, expr in _FEATURE_EXPRS.items()
            ],
        )
    )
    features = with_summary(eligible, scaling).selectExpr(
        "customer_id",
        "segment",
        *[
            f"coalesce(try_divide({expr} - {name}_mean, {name}_deviation), 0) AS {name}_z"
            for name, expr in _FEATURE_EXPRS.items()
        ],
    )
    clustered, converged = _fit_predict_kmeans(
        features, scaling.first()["customers"], num_clusters, seed
    )
    spend_window = Window.orderBy(desc("m_z"), desc("f_z"), "r_z")
    centroids = materialize_summary(
        clustered.groupBy("group")
        .agg(
            F.count("*").alias("customers"),
            *[avg(name).alias(name) for name in _SCALED_FEATURE_COLUMNS],
        )
        .withColumn("cluster_no", row_number().over(spend_window))
    )
    numbered = with_summary(
        clustered, centroids.select("group", "cluster_no"), ["group"]
    )
    customers = numbered.select(*features.columns, "cluster_no")
    centroids = centroids.drop("group").withColumn("converged", lit(converged))
    return Clustering(customers, centroids, scaling)


def _deviation(expr: str) -> str:
    """Return SQL for the population standard deviation, forced to exactly 0 for a constant.

    Merging per-task means can otherwise leave floating-point noise.
    """
    return f"if(min({expr}) = max({expr}), 0, stddev_pop({expr}))"


def _fit_predict_kmeans(
    features: DataFrame, count: int, num_clusters: int, seed: int
) -> tuple[DataFrame, bool]:
    if count == 0:
        return features.withColumn("group", lit(0)), True
    # Initial centroids are sampled by position, so reruns need the same partitioning and row order.
    partitioned = features.repartition(
        _MIN_TASKS + count // _POINTS_PER_TASK, "customer_id"
    )
    vectors = materialize(partitioned.sortWithinPartitions("customer_id")).withColumn(
        "features", array_to_vector(array(*_SCALED_FEATURE_COLUMNS))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-2, solver="row"
    )
    model = kmeans.setPredictionCol("group").fit(vectors)
    return model.transform(vectors), model.summary.numIter < _MAX_ITERATIONS
