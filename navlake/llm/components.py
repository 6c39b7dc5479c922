"""Connected components of large graphs, and tables that cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.session import new_work_path


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that a lost executor costs no recomputation."""
    path = new_work_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = edges.union(edges.select("v", "u"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node and component (its smallest node) of every node of the edges (u, v).

    Alternates the large-star and small-star steps until no edge changes; then
    every node is linked to its component's smallest node alone. Edges may repeat
    or run either way; loops are ignored, and an empty table gives no nodes.
    """

    def summary(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "edges")
    before, now = None, summary(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
        before, now = now, summary(edges)
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.union(roots)
