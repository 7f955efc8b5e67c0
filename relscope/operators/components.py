"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    ``edges`` has two columns of node numbers.  Every round links each
    node's larger neighbours, then its smaller ones, to the smallest node
    among them, until all components are stars; the number of rounds grows
    with the logarithm of the graph's size.  Rounds are written to the
    shared folder, so a lost executor repeats little.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    edges, before = materialize(edges, "component-edges"), None
    while (state := _state(edges)) != before:
        before = state
        edges = materialize(_link_smaller(_link_larger(edges)), "component-edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _state(edges: DataFrame) -> tuple[int, int | None]:
    hashed = F.xxhash64("u", "v")
    row = edges.agg(F.count("*"), F.sum(F.shiftright(hashed, 20)), F.bit_xor(hashed)).first()
    return tuple(row)


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    # Edges seen from their smaller end: (v, u) with u the larger neighbour.
    return (
        edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
        .join(least, "u")
        .select(F.col("w").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
