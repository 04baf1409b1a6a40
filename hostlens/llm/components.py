"""Connected components of a link table, computed by joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (`a`, `b`) with the smallest node it can reach.

    Alternates two steps until the links stop changing: each node hands the
    smallest of its neighbours to its larger neighbours, then to its smaller
    ones. Both keep components intact and shrink them towards stars, which
    takes a number of turns logarithmic in the length of the longest chain.
    No component is ever gathered in one task.

    Returns `node`, `component` for nodes that are not the smallest of their
    component. Links with a null end and links of a node to itself are ignored.
    """
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(),
        "links",
    )
    seen = _fingerprint(edges)
    while seen[0]:
        edges = materialize(_to_smaller(materialize(_to_larger(edges), "links")), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    checksum = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _written(least: DataFrame) -> DataFrame:
    """Written out, so that the join with it can split the partition of a node that very many links share."""
    return materialize(least, "least-neighbours")


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = _written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = _written(edges.groupBy("hi").agg(F.min("lo").alias("m")))
    moved = edges.join(least, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()
