"""K-means clustering on standardised features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.quoting import sql_literal
from tallyworks.models.examples import with_vector
from tallyworks.session import map_concurrently

logger = logging.getLogger(__name__)

# Both in standard deviations: Spark's convergence threshold, and the distance below which points count as identical.
_CONVERGENCE_TOLERANCE = 0.01
_SAME_POINT_TOLERANCE = 1e-9
# Maximum fraction of points that may be closer to another cluster's centroid than to their own.
_MISASSIGNMENT_TOLERANCE = 0.01


@dataclass(frozen=True)
class ClusteringResult:
    """Points with their assigned ``cluster``, the within-cluster sum of squared errors, and the silhouette score.

    The silhouette ranges from -1 to 1; higher values mean the number of clusters fits the data better.
    ``converged`` is false if the iteration limit was reached while assignments were still changing.
    """

    points: DataFrame
    sizes: list[int]
    squared_error: float
    silhouette: float | None
    converged: bool


def standardize(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats_exprs = {
        x: f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), NULL))"
        for x in features
    }
    scaled_exprs = [
        (
            f"({name} - {sql_literal(mean)}) / {sql_literal(stddev)} AS {name}"
            if stddev
            else f"0D AS {name}"
        )
        for name, (mean, stddev) in aggregate(examples, [], **stats_exprs)
        .first()
        .asDict()
        .items()
    ]
    return examples.selectExpr(
        *(name for name in examples.columns if name not in features), *scaled_exprs
    )


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    restarts: int = 3,
    iterations: int = 100,
    seed: int = 42,
) -> ClusteringResult:
    """Return the best of several k-means runs. No cluster is empty if there are at least ``k`` distinct points."""
    has_variance_expr = " OR ".join(f"min({x}) < max({x})" for x in features)
    n, has_variance = aggregate(
        points, [], n="count(*)", varied=has_variance_expr
    ).first()
    if not has_variance:
        return ClusteringResult(
            points.selectExpr("*", "0 AS cluster"), [n] if n else [], 0.0, None, True
        )
    vectors = with_vector(points, features)
    # The default solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=k,
            seed=seed + run,
            maxIter=iterations,
            tol=_CONVERGENCE_TOLERANCE,
            solver="row",
        )
        for run in range(restarts)
    ]
    models = map_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    assigned_df, cluster_stats, converged = _refine_until_converged(
        points, features, k, centroids, iterations
    )
    if not converged:
        logger.warning(
            "The %d clusters had not settled after %d further iterations", k, iterations
        )
    evaluator = ClusteringEvaluator(predictionCol="cluster")
    return ClusteringResult(
        points=assigned_df.select(*points.columns, "cluster"),
        sizes=[stats.size for stats in cluster_stats],
        squared_error=sum(stats.squared_error for stats in cluster_stats),
        silhouette=(
            evaluator.evaluate(with_vector(assigned_df, features))
            if len(cluster_stats) > 1
            else None
        ),
        converged=converged,
    )


def _refine_until_converged(
    points: DataFrame, features: Sequence[str], k: int, centroids: list, iterations: int
) -> tuple[DataFrame, list[Row], bool]:
    """Refine the centroids until no cluster is empty and assignments converge. Spark's result usually passes as is."""
    for _ in range(iterations):
        assigned_df = points.withColumn(
            "distances", _squared_distances(features, centroids)
        ).selectExpr(
            *points.columns,
            "array_min(distances) AS squared_distance",
            "int(array_position(distances, squared_distance)) - 1 AS cluster",
        )
        cluster_stats = _collect_cluster_stats(assigned_df, features)
        centroids = [stats.mean for stats in cluster_stats]
        if len(cluster_stats) < k:
            widest_cluster = max(cluster_stats, key=lambda stats: stats.reach)
            if widest_cluster.reach <= _SAME_POINT_TOLERANCE:
                return assigned_df, cluster_stats, True
            centroids.append(widest_cluster.farthest)
            continue
        distances_df = assigned_df.withColumn(
            "distances", _squared_distances(features, centroids)
        )
        num_misassigned = distances_df.filter(
            "distances[cluster] > array_min(distances)"
        ).count()
        if num_misassigned <= _MISASSIGNMENT_TOLERANCE * sum(
            stats.size for stats in cluster_stats
        ):
            return assigned_df, cluster_stats, True
    return assigned_df, cluster_stats, False


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    sums = (
        " + ".join(
            f"pow({x} - {sql_literal(coord)}, 2)"
            for x, coord in zip(features, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(sums)})")


def _collect_cluster_stats(
    assigned_df: DataFrame, features: Sequence[str]
) -> list[Row]:
    """Collect one row of statistics per non-empty cluster."""
    stats_df = aggregate(
        assigned_df,
        ["cluster"],
        size="count(*)",
        squared_error="sum(squared_distance)",
        reach="sqrt(max(squared_distance))",
        mean=f"array({', '.join(f'avg({x})' for x in features)})",
        farthest=f"array({', '.join(f'max_by({x}, squared_distance)' for x in features)})",
    )
    return sorted(stats_df.collect())
