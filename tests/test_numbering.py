"""Dense numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeriscope.operators.numbering import numbered


def test_numbers_follow_sparse_ids(spark):
    ids = [k * k * 1_000_003 for k in range(3000)] + [-5, 10**18]
    df = spark.createDataFrame([(i, i % 7) for i in ids], "id long, other long").repartition(6)
    up = {r["id"]: r["pos"] for r in numbered(df, [F.col("id")]).collect()}
    assert up == {i: k for k, i in enumerate(sorted(ids))}
    down = numbered(df, [F.desc("other"), F.asc("id")], "place").orderBy("place").collect()
    assert [(r["other"], r["id"]) for r in down] == sorted(((i % 7, i) for i in ids), key=lambda r: (-r[0], r[1]))
    assert [r["place"] for r in down] == list(range(len(ids)))


def test_numbers_of_no_rows(spark):
    assert numbered(spark.createDataFrame([], "id long"), [F.col("id")]).count() == 0
