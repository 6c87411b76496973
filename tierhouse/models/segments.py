"""Segment customers by order frequency and average order value with k-means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierhouse.reports.customers import completed_orders
from tierhouse.session import materialize
from tierhouse.sources.archive import Source, open_archive

# K-means has converged when at most this fraction of customers would be reassigned.
CONVERGENCE_TOLERANCE = 0.01


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers with completed orders into four segments by order count and average order value."""
    customers = materialize(
        completed_orders(open_archive(spark, source))
        .filter("amount >= 0")
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.avg("amount").alias("mean_total"))
    )
    return customers.withColumn(
        "segment",
        assign_kmeans_segments(customers, F.log1p("orders"), F.log1p("mean_total")),
    )


def assign_kmeans_segments(
    points: DataFrame, x_feature: Column, y_feature: Column
) -> Column:
    """Standardise the two features, run k-means and return a column with each point's segment (0 to 3).

    Lloyd's algorithm is initialised from the four quadrants rather than at random, so the result is
    deterministic, never worse than the quadrant split, and has stable segment IDs across runs.
    """
    x, y = _standardise_features(points, x_feature, y_feature)
    previous_segment = F.lit(-1)
    segment = (x > 0).cast("int") * 2 + (y > 0).cast("int")
    while True:
        centroids = (
            points.groupBy(segment.alias("segment"))
            .agg(
                F.avg(x).alias("x"),
                F.avg(y).alias("y"),
                F.count("*").alias("points"),
                F.count_if(segment != previous_segment).alias("moved"),
            )
            .collect()
        )
        if sum(row.moved for row in centroids) <= CONVERGENCE_TOLERANCE * sum(
            row.points for row in centroids
        ):
            return previous_segment
        previous_segment = segment
        segment = _nearest_centroid(centroids, x, y)


def _nearest_centroid(centroids: list[Row], x: Column, y: Column) -> Column:
    distances = [
        F.struct(
            F.hypot(x - centroid.x, y - centroid.y).alias("distance"),
            F.lit(centroid.segment).alias("segment"),
        )
        for centroid in centroids
    ]
    return F.array_min(F.array(distances))["segment"]


def _standardise_features(points: DataFrame, *features: Column) -> list[Column]:
    moments = points.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
