"""Table profiles: schema, null counts, summary statistics, value counts.

Each profile is one aggregate over the table (partial aggregation on every
partition, one small shuffle), then a reshaping of the single result row into
one row per column or per statistic. The schema itself is read from the plan
and costs no job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriscope.functions.names import quote
from aeriscope.operators.quantiles import exact_quantiles
from aeriscope.operators.series import dense_position

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def type_name(dtype: T.DataType) -> str:
    """SQL type name: bigint, double, string, timestamp_ntz, ..."""
    return dtype.simpleString()


def _c(name: str) -> Column:
    return F.col(quote(name))


def schema_info(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """One row per column: position (0-based), column, data_type, non_null
    (and the table's row count as ``rows`` when ``with_rows``)."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(_c(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
            *([F.col("_rows").alias("rows")] if with_rows else []),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column, nulls (rows where it is null)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(_c(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").alias("nulls")) for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Columns that are null in at least one row, with their null counts."""
    return null_counts(df).filter(F.col("nulls") > 0)


def _numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding count, mean, std, min, quartiles and max of each column.

    Large integers such as 64-bit ids lose digits as doubles, so the moments and
    quartiles of integer columns are computed on the exact differences from their
    minimum, which a first small aggregate finds. The quartiles come from
    ``exact_quantiles``, which never holds a column's values in one place.
    """
    cols = list(cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    ints = [c for c in cols if isinstance(types.get(c), T.IntegralType)]
    first = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.min(_c(c)).alias(f"a{i}") for i, c in enumerate(cols) if c in ints],
    ).first()
    anchors = {c: int(first[f"a{i}"]) for i, c in enumerate(cols) if c in ints and first[f"a{i}"] is not None}

    def shifted(c: str) -> Column:
        if c in anchors:
            return (_c(c) - F.lit(anchors[c])).cast("double")
        return _c(c).cast("double")

    def unshift(c: str, q: Column) -> Column:
        return F.transform(q, lambda x: x + F.lit(float(anchors[c]))) if c in anchors else q

    aggs = []
    for i, c in enumerate(cols):
        v, d = _c(c).cast("double"), shifted(c)
        mean = F.avg(d) + F.lit(float(anchors[c])) if c in anchors else F.avg(d)
        aggs += [
            F.count(v).alias(f"n{i}"),
            mean.alias(f"m{i}"),
            F.stddev_samp(d).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    if not cols:
        return one
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("_c"), shifted(c).alias("_v")) for i, c in enumerate(cols)]))
    )
    q = exact_quantiles(long, F.col("_v"), QUARTILES, by=["_c"])
    wide = q.agg(
        *[F.first(F.when(F.col("_c") == i, F.col("q")), ignorenulls=True).alias(f"q{i}") for i in range(len(cols))]
    )
    wide = wide.select(*[unshift(c, F.col(f"q{i}")).alias(f"q{i}") for i, c in enumerate(cols)])
    return one.crossJoin(F.broadcast(wide))


def _stat_columns(i: int) -> list[Column]:
    q = F.col(f"q{i}")
    return [F.col(f"n{i}"), F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), q[0], q[1], q[2], F.col(f"hi{i}")]


def _numeric_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def describe_by_column(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Summary statistics per numeric column, one row per column.

    count, mean, sample std (null below two values), min, p25, p50, p75
    (linear interpolation at rank p(n - 1), exact), max. Integer columns are
    read as doubles. All columns are computed in one aggregate.
    """
    cols = _numeric_names(df) if cols is None else list(cols)
    names = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
    rows = [
        F.struct(F.lit(c).alias("column"), *[v.alias(n) for v, n in zip(_stat_columns(i), names)])
        for i, c in enumerate(cols)
    ]
    return _numeric_summary(df, cols).select(F.inline(F.array(*rows)))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Summary statistics with one row per statistic and one column per measure.

    Statistics in order: count, mean, std, min, 25%, 50%, 75%, max (all as
    doubles; a statistic with no values is null).
    """
    cols = _numeric_names(df) if cols is None else list(cols)
    per_col = [_stat_columns(i) for i in range(len(cols))]
    rows = [
        F.struct(
            F.lit(stat).alias("statistic"),
            *[per_col[i][k].cast("double").alias(c) for i, c in enumerate(cols)],
        )
        for k, stat in enumerate(DESCRIBE_STATISTICS)
    ]
    return _numeric_summary(df, cols).select(F.inline(F.array(*rows)))


def text_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: distinct non-null values, most frequent value (ties to
    the smallest in binary order) and its count.

    The columns are unpivoted to (column, value), counted per value with
    partial aggregation, then reduced per column: no column's values are ever
    gathered in one place.
    """
    if not cols:
        schema = "column string, distinct bigint, top string, top_count bigint"
        return df.sparkSession.createDataFrame([], schema)
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _c(c).cast("string").alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull())
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value")))
    return per_value.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        best["value"].alias("top"),
        (-best["neg"]).alias("top_count"),
    )


def dataset_overview(df: DataFrame) -> DataFrame:
    """Profile of every column: position, column, data_type, non_null, nulls,
    numeric statistics (numeric columns) and text statistics (string columns)."""
    fields = df.schema.fields
    info = schema_info(df, with_rows=True)
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    num = describe_by_column(df, numeric).drop("count") if numeric else None
    txt = text_stats(df, text)
    out = info.withColumn("nulls", F.col("rows") - F.col("non_null")).drop("rows")
    if num is not None:
        out = out.join(F.broadcast(num), "column", "left")
    else:
        for c in ("mean", "std", "min", "p25", "p50", "p75", "max"):
            out = out.withColumn(c, F.lit(None).cast("double"))
    out = out.join(F.broadcast(txt), "column", "left")
    return out.select(
        "position",
        "column",
        "data_type",
        "non_null",
        "nulls",
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        "distinct",
        "top",
        "top_count",
    )


def check_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each name: present (exact name), numeric type, has a non-null value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [n for n in names if n in types]
    counts = df.agg(*[F.count(_c(n)).alias(f"c{i}") for i, n in enumerate(present)]) if present else None
    rows = []
    for n in names:
        if n in types:
            has = F.col(f"c{present.index(n)}") > 0
        else:
            has = F.lit(False)
        rows.append(
            F.struct(
                F.lit(n).alias("column"),
                F.lit(n in types).alias("present"),
                F.lit(n in types and is_numeric(types[n])).alias("numeric"),
                has.alias("has_values"),
            )
        )
    base = counts if counts is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


def column_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: min, max and count of non-null values (null min/max if none)."""
    aggs = []
    for i, c in enumerate(cols):
        v = _c(c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
            F.col(f"n{i}").alias("count"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*rows)))


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct non-null value, ranked by count descending then value.

    Counting is a partial aggregate; the ranking is one window over the
    counted values (one row per distinct value), meant for category columns
    whose distinct values are few next to the rows.
    """
    counted = df.filter(_c(col).isNotNull()).groupBy(_c(col).alias(col)).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.col(count_name).desc(), F.col(quote(col)).asc())
    return counted.select(F.row_number().over(w).cast("int").alias("rank"), quote(col), count_name)


def first_appearance(df: DataFrame, col: str, order_col: str) -> DataFrame:
    """Distinct values in order of first appearance: value, first_id, seen (1-based).

    ``order_col`` must be unique; then the first ids are unique too, and the
    ranking is a dense position over them, which splits a long list of
    distinct values into blocks instead of sorting it in one task.
    """
    firsts = df.groupBy(_c(col).alias(col)).agg(F.min(order_col).alias("first_id"))
    ranked = dense_position(firsts, "first_id", name="_seen")
    return ranked.select(quote(col), "first_id", (F.col("_seen") + 1).cast("int").alias("seen"))
