"""Segment customers by the distribution of their purchases across departments.

Uses k-means, initialised from each customer's favourite department. No iteration can increase the
total squared distance, so the segments are never worse than the initial grouping and do not depend
on a seed. MLlib's DataFrame k-means does not support custom initialisation.
"""

from __future__ import annotations

import json
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import create_literal_df
from cartlake.plans.customers import customer_lines
from cartlake.plans.marts import with_category_ids
from cartlake.scratch import materialize
from cartlake.tables import Shop

MEAN_SHARE_SCHEMA = (
    "segment int, customers bigint, department_id bigint, mean_share double"
)


class MeanShare(NamedTuple):
    """One department's component of a segment centroid."""

    segment: int
    customers: int
    department_id: int
    mean_share: float


def build_department_profiles(shop: Shop) -> DataFrame:
    """Return each customer's `total_items`, `favourite` department and `profile` of shares."""
    counts = (
        customer_lines(shop, with_category_ids(shop.lines, shop, "department_id"))
        .where("department_id IS NOT NULL")
        .groupBy("user_id", "department_id")
        .count()
    )
    by_customer = shop.in_tasks(counts, "user_id").groupBy("user_id")
    profiles = by_customer.agg(
        F.sum("count").alias("total_items"),
        F.expr("min_by(department_id, struct(-count, department_id)) AS favourite"),
        F.sort_array(F.collect_list(F.struct("department_id", "count"))).alias(
            "profile"
        ),
    )
    shares_sql = "transform(profile, p -> struct(p.department_id, p.count / total_items AS share))"
    return profiles.withColumn("profile", F.expr(shares_sql))


def segment_customers(
    shop: Shop,
    num_segments: int,
    convergence_threshold: float = 0.98,
    max_iterations: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Return customers with `segment` and squared `distance` to its centroid, and the centroids.

    Stops once the fraction of customers already assigned to their nearest centroid reaches
    `convergence_threshold`, or after `max_iterations`.
    """
    profiles = materialize(build_department_profiles(shop))
    favourite_counts = (
        profiles.groupBy("favourite").count().orderBy(F.desc("count"), "favourite")
    )
    top_departments = F.lit(
        [row.favourite for row in favourite_counts.take(num_segments - 1)]
    ).cast("array<bigint>")
    initial_segment = F.array_position(top_departments, F.col("favourite")).cast("int")
    assigned = profiles.withColumn("segment", initial_segment)
    customer_count = profiles.count()
    for _ in range(max(max_iterations, 1)):
        centroids = _compute_centroids(assigned)
        with_distances = materialize(
            assigned.withColumn("distances", _squared_distances(centroids))
        )
        nearest = F.array_min("distances")["segment"]
        if (
            with_distances.where(nearest == F.col("segment")).count()
            >= convergence_threshold * customer_count
        ):
            break
        assigned = with_distances.withColumn("segment", nearest)

    distance_sql = "filter(distances, d -> d.segment = segment)[0].distance AS distance"
    customers = with_distances.selectExpr(
        "user_id", "total_items", "segment", distance_sql
    )
    return customers, create_literal_df(
        profiles.sparkSession, centroids, MEAN_SHARE_SCHEMA
    )


def _compute_centroids(assigned: DataFrame) -> list[MeanShare]:
    """Compute the centroids as one row per segment and department."""
    entries = assigned.selectExpr("segment", "posexplode(profile) AS (index, entry)")
    totals = (
        entries.groupBy("segment", "entry.department_id")
        .agg(F.sum("entry.share"), F.expr("count_if(index = 0)"))
        .collect()
    )
    segment_sizes = Counter()
    for segment, _, _, first_entry_count in totals:
        segment_sizes[segment] += first_entry_count
    return [
        MeanShare(
            segment,
            segment_sizes[segment],
            department,
            share_sum / segment_sizes[segment],
        )
        for segment, department, share_sum, _ in sorted(totals)
    ]


def _squared_distances(centroids: list[MeanShare]) -> Column:
    """Compute the squared `distance` to each `segment`, iterating over the sparse profile only."""
    segments = sorted({mean.segment for mean in centroids})
    by_department = {mean.department_id: [0.0] * len(segments) for mean in centroids}
    for mean in centroids:
        by_department[mean.department_id][
            segments.index(mean.segment)
        ] = mean.mean_share
    squared_norms = [
        sum(share**2 for share in shares) for shares in zip(*by_department.values())
    ]

    def array_literal(values: list, element_type: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")

    mean_shares = F.map_from_arrays(
        array_literal(list(by_department), "bigint"),
        array_literal(list(by_department.values()), "array<double>"),
    )

    def add_department(distances: Column, entry: Column) -> Column:
        return F.zip_with(
            distances,
            mean_shares[entry.department_id],
            lambda distance, mean: distance + entry.share * (entry.share - 2 * mean),
        )

    return F.zip_with(
        F.aggregate("profile", array_literal(squared_norms, "double"), add_department),
        array_literal(segments, "int"),
        lambda distance, segment: F.struct(
            F.greatest(distance, F.lit(0.0)).alias("distance"), segment.alias("segment")
        ),
    )
