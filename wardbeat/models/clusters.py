"""Unsupervised k-means clustering of the lake's ECG windows."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    posexplode,
    struct,
    var_pop,
)

from wardbeat.models.features import POINT_COLUMNS
from wardbeat.storage import materialize, single_row_df, store

Centre = Sequence[float]


def assign_clusters(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the `cluster_id` of the nearest centre and the squared Euclidean `distance` to it."""
    offsets = [
        [col(name) - float(value) for name, value in zip(POINT_COLUMNS, centre)]
        for centre in centres
    ]
    distances = array(
        *[
            sum(offset * offset for offset in centre_offsets)
            for centre_offsets in offsets
        ]
    ).cast("array<double>")
    min_distance = array_min(distances)
    cluster_id = (array_position(distances, min_distance) - 1).cast("int")
    return points.withColumns({"cluster_id": cluster_id, "distance": min_distance})


def _fit_kmeans(
    points: DataFrame, num_clusters: int, target_cost_ratio: float, max_runs: int
) -> list[Centre]:
    """Return the best run's centres, stopping early once cost / total sum of squares is at most `target_cost_ratio`."""
    total_sum_of_squares = points.agg(
        sum(var_pop(name) for name in POINT_COLUMNS) * count("*")
    ).first()[0]
    if not total_sum_of_squares:
        return [list(point) for point in points.select(*POINT_COLUMNS).take(1)]
    vectors = points.select(array_to_vector(array(*POINT_COLUMNS)).alias("features"))
    fits = []
    for seed in range(max_runs):
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
        fits.append(
            (
                model.summary.trainingCost,
                [centre.tolist() for centre in model.clusterCenters()],
            )
        )
        if fits[-1][0] <= target_cost_ratio * total_sum_of_squares:
            break
    return min(fits)[1]


def _reseed_empty_clusters(
    points: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Drop empty clusters and reseed from the farthest points. Duplicates can leave k-means with too few clusters."""
    while True:
        farthest = F.max(struct("distance", *POINT_COLUMNS)).alias("farthest")
        non_empty_clusters = (
            assign_clusters(points, centres)
            .groupBy("cluster_id")
            .agg(farthest)
            .collect()
        )
        centres = sorted(centres[row.cluster_id] for row in non_empty_clusters)
        distance, *point = max(
            (row.farthest for row in non_empty_clusters), default=[0]
        )
        if len(centres) == num_clusters or distance == 0:
            return centres
        centres.append(point)


def cluster_windows(
    points: DataFrame,
    output: str,
    num_clusters: int = 6,
    target_cost_ratio: float = 0.18,
    max_runs: int = 5,
) -> DataFrame:
    """Assign each point a `cluster_id` and write the `centres`. Clusters are numbered by ascending mean signal."""
    points = materialize(points)
    centres = _reseed_empty_clusters(
        points,
        _fit_kmeans(points, num_clusters, target_cost_ratio, max_runs),
        num_clusters,
    )
    indexed_centres = posexplode(lit(centres).cast("array<array<double>>")).alias(
        "cluster_id", "centre"
    )
    coordinates = [
        col("centre")[axis].alias(name) for axis, name in enumerate(POINT_COLUMNS)
    ]
    store(
        single_row_df(points.sparkSession)
        .select(indexed_centres)
        .select("cluster_id", *coordinates),
        f"{output}/centres",
    )
    return assign_clusters(points, centres).drop("distance")
