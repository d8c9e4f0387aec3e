"""Graph algorithms built on iterative joins and aggregations. Every iteration is checkpointed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import repartition_fully, union_by_name
from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import cached, materialize

# At 16 bytes per score, this limits the broadcast to a few tens of megabytes.
MAX_BROADCAST_NODES = 2_000_000
_EDGES_PER_PART = 500_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the weighted PageRank `score` to `nodes`, whose ids are in `node`.

    `edges` has one row per `source` and `target`, with its `weight`. A node's score is the sum of
    its incoming contributions plus a uniform share of the teleport and dangling-node mass. Edges
    are partitioned once and never reshuffled. Scores are broadcast if there are few enough nodes,
    and otherwise shuffled to each salt bucket (`part`) of their node's edges.
    """
    nodes = materialize(nodes)
    node_count = max(nodes.count(), 1)
    links = _build_transition_edges(nodes, edges, damping)
    can_broadcast = node_count <= MAX_BROADCAST_NODES
    if can_broadcast:
        links = repartition_fully(links, "target")
    else:
        links = repartition_fully(links, "source", "part").sortWithinPartitions(
            "source", "part"
        )

    def join_scores(scores: DataFrame) -> DataFrame:
        source_scores = scores.withColumnRenamed("target", "source")
        if can_broadcast:
            return links.join(
                F.broadcast(source_scores.select("source", "score")), "source"
            )
        salted_scores = source_scores.selectExpr(
            "source", "score", "explode(sequence(0, parts - 1)) AS part"
        )
        return links.join(salted_scores, ["source", "part"])

    with cached(links):
        num_buckets = F.max("parts").alias("parts")
        scores = links.groupBy("target").agg(
            F.lit(1 / node_count).alias("score"), num_buckets
        )
        for _ in range(iterations):
            contribs = materialize(
                join_scores(scores)
                .groupBy("target")
                .agg(F.expr("sum(share * score) score"), num_buckets)
            )
            base_score = (
                1 - (contribs.select(F.sum("score")).first()[0] or 0)
            ) / node_count
            scores = contribs.withColumn("score", F.col("score") + base_score)
    return nodes.join(scores.selectExpr("target AS node", "score"), "node")


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge with its damped transition probability (`share`) and salt bucket (`part`).

    Edges of high-degree sources are salted across several buckets. Every node also gets a
    zero-weight self-loop, which keeps it in each iteration and carries its bucket count (`parts`).
    """
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing"),
        F.ceil(F.count("*") / _EDGES_PER_PART).alias("parts"),
    )
    transitions = join_group_aggregates(edges, source_stats, ["source"]).select(
        "source",
        "target",
        F.pmod(F.xxhash64("target"), "parts").alias("part"),
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0L AS part", "0D AS share"
    )
    loops_with_counts = self_loops.join(
        source_stats.drop("outgoing"), "source", "left"
    ).fillna(1, "parts")
    return union_by_name([transitions, loops_with_counts])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component`, the smallest (root) id connected to it.

    `edges` has two id columns. Uses the alternating large-star and small-star algorithm of
    Kiveris et al. (SoCC 2014): it converges in few iterations even for long chains, never increases
    the edge count, and finds a node's minimum neighbour by aggregation, regardless of its degree.
    """
    id_cols = edges.columns
    edges = edges.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = materialize(edges.where("high != low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_group_aggregates(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_group_aggregates(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where("points > 0 AND edges > 1").isEmpty()
