"""CSV exports read into typed tables.

Spark takes only one null token and infers types per file; exports mark
missing values in many ways (``NA``, ``n/a``, ``None``, ...). So every
column is first read as text with an explicit schema (no inference pass over
the data), the missing-value tokens are turned into nulls, and only then is
each column cast to its type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriscope.functions.names import quote
from aeriscope.functions.numeric import PLAIN_DECIMAL_PATTERN

# Text that means "no value" in the exports (an empty field included).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

_LONG_PATTERN = r"^[+-]?[0-9]{1,19}\z"
_BOOL_PATTERN = r"^(True|False|true|false|TRUE|FALSE)$"


def null_tokens(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """``c`` with the exact missing-value tokens turned into null."""
    return F.when(~c.isin(*tokens), c)


def read_text_csv(spark: SparkSession, path: str, names: Sequence[str], multiline: bool = True) -> DataFrame:
    """Read a header CSV with every column as text, by the given names.

    Fields are double-quoted when they hold a comma, quote or line break,
    and quotes inside are doubled. Surrounding blanks are kept.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


def infer_types(df: DataFrame) -> dict[str, T.DataType]:
    """Choose long, double, boolean or string per text column in one aggregate:
    the narrowest type that every non-null value reads as."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(quote(c))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(_LONG_PATTERN) & v.try_cast("long").isNotNull()).alias(f"l{i}"),
            F.count_if(F.trim(v).rlike(PLAIN_DECIMAL_PATTERN)).alias(f"d{i}"),
            F.count_if(v.rlike(_BOOL_PATTERN)).alias(f"b{i}"),
        ]
    row = df.agg(*aggs).first()
    out: dict[str, T.DataType] = {}
    for i, c in enumerate(df.columns):
        n = row[f"n{i}"]
        if n and row[f"l{i}"] == n:
            out[c] = T.LongType()
        elif n and row[f"d{i}"] == n:
            out[c] = T.DoubleType()
        elif n and row[f"b{i}"] == n:
            out[c] = T.BooleanType()
        else:
            out[c] = T.StringType()
    return out


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a header CSV export into a typed table.

    With ``schema``, the file's columns are matched by name if its header holds
    the schema's names in any order, else taken by position. They are cast to
    the schema's types after the missing-value tokens are nulled; timestamps
    are read in ISO form. Without it, names come from the
    header and types from ``infer_types`` (one extra aggregate). Values that
    do not read as their type become null.

    ``multiline`` allows quoted fields with line breaks; Spark then reads
    each file in one task, so large exports should come as many files, or
    be read with ``multiline=False`` when no field holds a line break (files
    are then split across tasks).
    """
    names = spark.read.option("header", True).option("multiLine", multiline).option("escape", '"').csv(path).columns
    if schema is None:
        text = read_text_csv(spark, path, names, multiline)
        cleaned = text.select(*[null_tokens(F.col(quote(c)), tokens).alias(c) for c in names])
        types = infer_types(cleaned)
        return cleaned.select(*[F.col(quote(c)).try_cast(types[c]).alias(c) for c in names])
    if sorted(names) != sorted(schema.fieldNames()):
        names = schema.fieldNames()
    text = read_text_csv(spark, path, names, multiline)
    out = []
    for f in schema.fields:
        v = null_tokens(F.col(quote(f.name)), tokens)
        out.append(v.alias(f.name) if isinstance(f.dataType, T.StringType) else v.try_cast(f.dataType).alias(f.name))
    return text.select(*out)
