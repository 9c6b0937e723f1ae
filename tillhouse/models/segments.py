"""Visit segmentation using k-means on spend, length of stay and party size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    ln,
    stddev_pop,
    struct,
)

from tillhouse.functions.clock import seconds_between
from tillhouse.sinks.scratch import materialize

MEASURES = ("spend", "stay_seconds", "guests")

# Clustering has converged once this fraction of visits are closest to their own cluster's mean.
CONVERGENCE_THRESHOLD = 0.95

Point = list[float]


def visits(tickets: DataFrame) -> DataFrame:
    """Return one row per order whose spend, stay and party size are all non-null and positive."""
    stay_seconds = seconds_between(F.min("opened_date"), F.max("paid_date"))
    return (
        tickets.filter("ticket_id IS NOT NULL")
        .groupBy("ticket_id")
        .agg(
            F.sum("total_amount").alias("spend"),
            stay_seconds.cast("long").alias("stay_seconds"),
            F.max("number_of_guests").alias("guests"),
        )
        .filter(" AND ".join(f"{name} > 0" for name in MEASURES))
    )


def _with_scaled_features(df: DataFrame) -> DataFrame:
    """Add `point`: the log-transformed measures, each standardized to mean 0 and variance 1."""
    moments = df.agg(*[struct(avg(ln(m)), stddev_pop(ln(m))) for m in MEASURES]).first()
    scaled = [
        (ln(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, moments)
    ]
    return df.withColumn("point", array(*scaled))


def _nearest_center_sql(centers: list[Point]) -> str:
    """Build SQL for a struct of the squared `distance` to the nearest center and its `segment`."""
    candidates = [
        f"struct({' + '.join(f'pow(point[{i}] - {x!r}D, 2)' for i, x in enumerate(center))}"
        f" AS distance, {segment} AS segment)"
        for segment, center in enumerate(centers)
    ]
    return f"array_min(array({', '.join(candidates)}))"


def _reseed_empty_clusters(
    points: DataFrame, centers: list[Point], k: int
) -> list[Point]:
    """Return `k` centers with non-empty clusters, or fewer if there are too few distinct points.

    k-means can return too few centers or an empty cluster. Each missing center is seeded at the
    point farthest from the existing centers.
    """
    while True:
        farthest = (
            points.selectExpr("point", f"{_nearest_center_sql(centers)} AS nearest")
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")).alias("outlier"))
            .collect()
        )
        centers = sorted(centers[row.segment] for row in farthest)
        outlier = max(row.outlier for row in farthest)
        if len(centers) == k or outlier.distance < 1e-24:
            return centers
        centers.append(outlier.point)


def refine_centers(points: DataFrame, centers: list[Point], k: int) -> list[Point]:
    """Run Lloyd iterations until the share of stable assignments meets `CONVERGENCE_THRESHOLD`."""
    mean = array(*[avg(col("point")[axis]) for axis in range(len(MEASURES))])
    while True:
        centers = _reseed_empty_clusters(points, centers, k)
        assignment = expr(f"{_nearest_center_sql(centers)}.segment")
        means = [
            point for _, point in sorted(points.groupBy(assignment).agg(mean).collect())
        ]
        is_stable = assignment == expr(f"{_nearest_center_sql(means)}.segment")
        if (
            points.agg(avg(is_stable.cast("double"))).first()[0]
            >= CONVERGENCE_THRESHOLD
        ):
            return centers
        centers = means


def segment_visits(tickets: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each visit a `segment` out of `k`, numbered in ascending order of typical spend."""
    visits_df = materialize(visits(tickets))
    if visits_df.isEmpty():
        return visits_df.withColumn("segment", lit(0))
    points = _with_scaled_features(visits_df)
    kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=0.01)
    model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    centers = refine_centers(points, [c.tolist() for c in model.clusterCenters()], k)
    return points.selectExpr(
        *visits_df.columns, f"{_nearest_center_sql(centers)}.segment AS segment"
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's visit count and its mean spend, stay and party size."""
    means = [avg(col(name).cast("double")).alias(f"mean_{name}") for name in MEASURES]
    return segmented.groupBy("segment").agg(count("*").alias("visits"), *means)
