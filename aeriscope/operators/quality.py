"""Data-quality operators: re-sent copies, referential checks.

Copies are found with a grouping aggregate (partial aggregation, so a group
of copies holding a third of all rows is still reduced on every partition
first). Per-row flags are attached by joining back on the row's unique id,
which cannot be skewed. Referential checks count the referencing rows per
key before the join, so the join sees one row per distinct key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote


def collapse_copies(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    count_name: str = "copies",
) -> DataFrame:
    """One row per group of copies (rows equal in ``key_cols``, null equal to
    null): the group's row with the smallest ``order_col`` and the group size.

    Output columns keep the input order, plus ``count_name``.
    """
    keys = list(key_cols)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    first = F.min(F.struct(F.col(quote(order_col)).alias(order_col), *[F.col(quote(c)).alias(c) for c in rest]))
    g = df.groupBy(*[quote(k) for k in keys]).agg(first.alias("_first"), F.count(F.lit(1)).alias(count_name))
    flat = g.select(*[quote(k) for k in keys], "_first.*", count_name)
    return flat.select(*[quote(c) for c in df.columns], count_name)


def first_ids(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """The smallest ``order_col`` of every group of copies (one column)."""
    return df.groupBy(*[quote(k) for k in key_cols]).agg(F.min(quote(order_col)).alias(order_col)).select(order_col)


def flag_copies(df: DataFrame, key_cols: Sequence[str], order_col: str, flag: str = "is_copy") -> DataFrame:
    """Add ``flag``: true when a row with a smaller ``order_col`` has the same
    ``key_cols`` (null equal to null). ``order_col`` must be unique."""
    firsts = first_ids(df, key_cols, order_col).withColumn("_first", F.lit(True))
    return df.join(firsts, order_col, "left").withColumn(flag, F.col("_first").isNull()).drop("_first")


def orphan_check(
    fact: DataFrame,
    fact_key: str,
    dim: DataFrame,
    dim_key: str,
    name: str,
) -> DataFrame:
    """Referential check of ``fact.fact_key`` against ``dim.dim_key``.

    One row: check (``name``), rows (all fact rows), nulls (null references),
    orphans (non-null references with no match) and orphan_keys (distinct
    unmatched values). Matching is exact.
    """
    refs = fact.groupBy(F.col(quote(fact_key)).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(quote(dim_key)).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    matched = refs.join(keys.withColumn("_m", F.lit(True)), "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_m").isNull()
    return matched.agg(
        F.lit(name).alias("check"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphans"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
    )
