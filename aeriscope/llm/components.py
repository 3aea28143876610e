"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriscope.storage import new_table_path, write_table


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with its component's least node.

    Each step hangs the neighbours of a node below the least of them, first the
    larger ones, then the smaller ones, until every component is a star. The
    edges never outnumber those at the start, and each step is written, so a
    lost executor costs one step. Returns node and component.
    """
    spark = edges.sparkSession

    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        """Neighbours of each node below the least node among it and them."""
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        joined = pairs.join(least, "a")
        if larger:
            joined = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            joined = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b"))
            )
        return joined.filter("a != b").distinct()

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        table = write_table(pairs, new_table_path(spark, "edges"))
        mark = table.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        return table, tuple(mark)

    # Edges always point from the larger node to the smaller one.
    edges, before = stored(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while before[0]:
        edges, now = stored(hung(hung(edges, True), False))
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
