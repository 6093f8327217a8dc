"""Segment borrowers with k-means on income, loan amount, employment length and credit lines."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from lendkit.operators.stacking import create_literal_df
from lendkit.sources.warehouse import Warehouse

FEATURES = ("annual_inc_capped", "loan_amnt", "emp_length_num", "total_acc")
PROFILES_TABLE = "segment_profiles"

# K-means stops once no center moves by more than this many standard deviations in an iteration.
TOLERANCE = 0.01

# A fit has converged if at most this fraction of loans is closer to another segment's mean.
MAX_MISASSIGNED_FRACTION = 0.02

# An initialization can leave a segment empty or fail to converge, so try up to this many.
NUM_INITIALIZATIONS = 3


@dataclass(frozen=True)
class _Segments:
    """Cluster centers, with the count and feature means of the loans nearest to each center."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


def segment_borrowers(
    fact: DataFrame, target: Warehouse, num_segments: int = 5, max_passes: int = 100
) -> DataFrame:
    """Return each loan's ``segment`` (1 is the largest) and its ``distance`` to the segment mean.

    Features are mean-imputed and scaled to unit variance. Each segment's size and means, in the
    original units, are published to ``PROFILES_TABLE``. If clustering doesn't converge within
    ``max_passes`` iterations, the job fails and publishes nothing.
    """
    means, stddevs = _compute_scaling_stats(fact)
    points = fact.select(
        "loan_id", *map(_standardize, FEATURES, means.tolist(), stddevs.tolist())
    )
    segments = _fit(points, num_segments if stddevs.any() else 1, max_passes)

    profiles = [
        {
            "segment": segment_id,
            "loan_count": int(size),
            **dict(zip(FEATURES, means + centroid * stddevs)),
        }
        for segment_id, (size, centroid) in enumerate(
            zip(segments.sizes, segments.means), 1
        )
        if size
    ]
    ddl = ", ".join(
        ["segment int, loan_count bigint", *[f"{name} double" for name in FEATURES]]
    )
    target.replace(PROFILES_TABLE, create_literal_df(target.spark, profiles, ddl))

    squared_distance = element_at(_squared_distances(segments.means), col("segment"))
    return points.withColumn("segment", _nearest_center(segments.centers)).select(
        "loan_id", "segment", sqrt(squared_distance).alias("distance")
    )


def _compute_scaling_stats(fact: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and its standard deviation after mean imputation."""

    def build_stats_sql(name: str) -> str:
        variance = f"var_pop(double({name})) * count({name}) / count(*)"
        stddev = f"if(min({name}) < max({name}), sqrt({variance}), 0)"
        return f"array(ifnull(avg(double({name})), 0), {stddev})"

    means, stddevs = np.array(
        fact.selectExpr(*map(build_stats_sql, FEATURES)).first()
    ).T
    return means, stddevs


def _standardize(name: str, mean: float, deviation: float) -> Column:
    centered = col(name).cast("double") - mean
    return zeroifnull(try_divide(centered, lit(deviation))).alias(name)


def _fit(points: DataFrame, k: int, max_passes: int) -> _Segments:
    if k == 1:
        overall_mean = np.zeros((1, len(FEATURES)))
        return _Segments(overall_mean, np.array([points.count()]), overall_mean)

    vectors = points.select(array_to_vector(array(*FEATURES)).alias("features"))
    for seed in range(NUM_INITIALIZATIONS):
        kmeans = KMeans(k=k, initSteps=5, tol=TOLERANCE, maxIter=max_passes, seed=seed)
        segments = _assign_segments(
            points, np.array(kmeans.fit(vectors).clusterCenters())
        )
        num_misassigned = points.where(
            _nearest_center(segments.centers) != _nearest_center(segments.means)
        ).count()
        num_found = len(segments.sizes)
        has_all_segments = (
            num_found == k or num_found == points.select(*FEATURES).distinct().count()
        )
        if (
            has_all_segments
            and num_misassigned <= MAX_MISASSIGNED_FRACTION * segments.sizes.sum()
        ):
            return segments
    raise RuntimeError(f"{k} segments did not settle within {max_passes} passes")


def _assign_segments(points: DataFrame, centers: np.ndarray) -> _Segments:
    """Assign points to their nearest center and return the non-empty segments, largest first."""
    grouped = points.groupBy(_nearest_center(centers).alias("segment"))
    stats = grouped.agg(
        count("*").alias("size"), array(*map(avg, FEATURES)).alias("mean")
    )
    rows = sorted(stats.collect(), key=lambda row: (-row.size, row.segment))
    return _Segments(
        centers=centers[[row.segment - 1 for row in rows]],
        sizes=np.array([row.size for row in rows]),
        means=np.array([row.mean for row in rows]),
    )


def _nearest_center(centers: np.ndarray) -> Column:
    distances = _squared_distances(centers)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(centers: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(FEATURES, center)
        )
        for center in centers.tolist()
    ]
    return expr(f"array({', '.join(distance_exprs)})")
