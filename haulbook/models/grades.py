"""Crude grades for blending and pricing: k-means over each tank's gravity and sediment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.accounting import is_live, is_oil
from haulbook.models import ConvergenceError
from haulbook.sources.scratch import materialize

Point = tuple[float, float]

_FEATURE_COLS = ("mean_gravity", "mean_bsw")

# Relative differences below this are floating-point noise caused by summation order.
_NOISE_TOLERANCE = 1e-10


def aggregate_tank_quality(ledger: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Return the mean gravity and sediment of each tank with enough oil hauls that report both."""
    reading_cols = ["converted_gravity", "bsw_percent"]
    hauls = ledger.filter(is_live() & is_oil()).dropna(
        subset=["tank_id", *reading_cols]
    )
    means = [
        F.avg(reading).alias(feature)
        for reading, feature in zip(reading_cols, _FEATURE_COLS)
    ]
    tanks = hauls.groupBy("tank_id").agg(F.count("*").alias("tickets"), *means)
    return tanks.filter(F.col("tickets") >= min_tickets).drop("tickets")


def cluster_crude_grades(
    ledger: DataFrame,
    num_grades: int = 4,
    tolerance: float = 0.001,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each tank a ``grade``, numbered from the heaviest crude to the lightest.

    Clusters are initialised from gravity quantile buckets rather than random centroids, so the
    result is reproducible and never worse than the buckets. MLlib's k-means is not used because
    it does not accept initial centroids. Each iteration is one aggregation by grade.

    Args:
        tolerance: Iteration stops once at most this fraction of the tanks changes grade.

    Raises:
        ConvergenceError: If clustering does not converge within ``max_iterations``.
    """
    tanks = materialize(aggregate_tank_quality(ledger), "qualities")
    quantiles = F.percentile_approx(
        "mean_gravity", [(n + 1) / num_grades for n in range(num_grades)]
    )
    upper_bounds, *stddevs = tanks.agg(
        quantiles, *map(_feature_stddev, _FEATURE_COLS)
    ).first()
    grade = F.lit(0)
    if upper_bounds:
        bucket = sum(
            (F.col("mean_gravity") > bound).cast("int") for bound in upper_bounds
        )
        grade = _run_kmeans(
            tanks, bucket, num_grades, stddevs, tolerance, max_iterations
        )
    return tanks.select("tank_id", *_FEATURE_COLS, (grade + 1).alias("grade"))


def _feature_stddev(axis: str) -> Column:
    """Return a feature's standard deviation, or null if it is only floating-point noise."""
    stddev = F.stddev_pop(axis)
    return F.when(stddev > F.max(F.abs(axis)) * _NOISE_TOLERANCE, stddev)


def _nearest(centroids: list[Point], stddevs: list[float | None]) -> Column:
    """Return a struct of the nearest centroid's squared standardised ``distance`` and ``index``."""

    def build_candidate(index: int, centroid: Point) -> Column:
        features = zip(_FEATURE_COLS, centroid, stddevs)
        scaled_diffs = [
            (F.col(name) - mean) / stddev for name, mean, stddev in features if stddev
        ]
        distance = sum((diff * diff for diff in scaled_diffs), F.lit(0.0))
        return F.struct(distance.alias("distance"), F.lit(index).alias("index"))

    return F.array_min(
        F.array(*[build_candidate(*pair) for pair in enumerate(centroids)])
    )


def _run_kmeans(
    tanks: DataFrame,
    cluster_id: Column,
    num_clusters: int,
    stddevs: list[float | None],
    tolerance: float,
    max_iterations: int,
) -> Column:
    """Run Lloyd's algorithm from an initial assignment; return cluster IDs ordered by gravity."""
    means = [F.avg(feature) for feature in _FEATURE_COLS]
    centroids = sorted(
        {tuple(row[1:]) for row in tanks.groupBy(cluster_id).agg(*means).collect()}
    )
    for _ in range(max_iterations):
        nearest = _nearest(centroids, stddevs)
        previous_id, cluster_id = cluster_id, nearest["index"]
        outlier = F.max(F.struct(nearest["distance"], *_FEATURE_COLS)).alias("outlier")
        num_reassigned = F.count_if(cluster_id != previous_id).alias("moves")
        summary = tanks.groupBy(cluster_id.alias("group")).agg(
            F.struct(*means).alias("centre"),
            F.count("*").alias("tanks"),
            num_reassigned,
            outlier,
        )
        clusters = sorted(summary.collect(), key=lambda row: row.centre)
        centroids = [tuple(row.centre) for row in clusters]
        max_distance, *farthest = max(row.outlier for row in clusters)
        if len(centroids) < num_clusters and max_distance > _NOISE_TOLERANCE**2:
            centroids.append(
                tuple(farthest)
            )  # Reseed an empty cluster at the farthest point.
        elif sum(row.moves for row in clusters) <= tolerance * sum(
            row.tanks for row in clusters
        ):
            return (
                F.array_position(F.lit([row.group for row in clusters]), cluster_id) - 1
            ).cast("int")
    raise ConvergenceError(f"the grades still change after {max_iterations} iterations")
