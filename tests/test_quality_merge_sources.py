"""Copies, referential checks, version merges, CSV reading and catalogs."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriscope.operators import joins, merge, quality
from aeriscope.sources import MissingInputsError, load_catalog, load_required, read_csv
from aeriscope.storage import new_table_path


def test_collapse_and_flag_copies(spark):
    rows = [
        (1, "d1", None, 1.0), (2, "d1", None, 1.0), (3, "d1", "x", 1.0), (4, "d2", None, None),
        (5, "d2", None, None), (6, "d1", None, 1.0), (7, "d1", None, 2.0),
    ]
    df = spark.createDataFrame(rows, "rid long, dev string, t string, v double")
    got = {r.rid: r.copies for r in quality.collapse_copies(df, ["dev", "t", "v"], "rid").collect()}
    assert got == {1: 3, 3: 1, 4: 2, 7: 1}
    assert sum(got.values()) == len(rows)
    flags = {r.rid: r.is_copy for r in quality.flag_copies(df, ["dev", "t", "v"], "rid").collect()}
    assert flags == {1: False, 2: True, 3: False, 4: False, 5: True, 6: True, 7: False}


def test_orphan_check(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",), ("z",), ("y",)], "k string")
    dim = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "k string")
    r = quality.orphan_check(fact, "k", dim, "k", "f.k").first()
    assert (r.check, r.rows, r.nulls, r.orphans, r.orphan_keys) == ("f.k", 7, 1, 3, 2)


def test_join_with_suffix_many_to_many(spark):
    left = spark.createDataFrame([("d", 1.0), ("d", 2.0)], "Date string, NO2 double")
    right = spark.createDataFrame([("d", 5.0), ("d", 6.0), ("d", 7.0)], "Date string, NO2 double")
    out = joins.join_with_suffix(left, right, ["Date"])
    assert sorted(out.columns) == ["Date", "NO2_x", "NO2_y"]
    assert out.count() == 6


def _health_rows(n=60, seed=1):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for rid in range(n):
        versions = rng.choice([1, 1, 2, 3])
        for v in range(versions):
            row = (rid, base + dt.timedelta(days=v), float(rng.randint(0, 100)))
            rows.append(row)
            if rng.random() < 0.2:
                rows.append(row)
    return rows


def test_version_store_is_order_and_repeat_independent(spark):
    rows = _health_rows()
    schema = "record_id long, updated_at timestamp_ntz, score double"
    df = spark.createDataFrame(rows, schema)
    want = {}
    for rid, at, score in rows:
        if rid not in want or at > want[rid][0]:
            want[rid] = (at, score)
    versions = {rid: len({at for r2, at, _ in rows if r2 == rid}) for rid, _, _ in rows}
    part = F.pmod(F.col("record_id") + F.dayofmonth("updated_at"), F.lit(3))
    batches = [df.filter(part == i) for i in range(3)]
    results = []
    for order in ([0, 1, 2], [2, 0, 1, 0, 2]):
        store = merge.VersionStore(spark, new_table_path(spark, "versions"), "record_id", "updated_at")
        for i in order:
            store.merge(batches[i])
        results.append({r.record_id: (r.updated_at, r.score, r.versions) for r in store.current().collect()})
    assert results[0] == results[1]
    assert results[0] == {rid: (at, score, versions[rid]) for rid, (at, score) in want.items()}


def test_read_csv_tokens_quotes_and_line_breaks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented export lines for the test.
    text = (
        "id,name,value,when\n"
        '1,"plain",1.5,2024-01-02T03:04:05\n'
        '2,NA,n/a,2024-01-02T03:04:05\n'
        '3," padded ",,\n'
        '4,"comma, inside",NaN,None\n'
        '5,"line\nbreak",2e3,2024-02-29T00:00:00\n'
        '6,"say ""hi""",null,NULL\n'
        "7,None,-200,2024-03-01T10:00:00\n"
    )
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("when", T.TimestampNTZType()),
        ]
    )
    got = {r.id: r for r in read_csv(spark, path, schema).collect()}
    assert got[1].name == "plain" and got[1].value == 1.5 and got[1].when == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[2].name is None and got[2].value is None
    assert got[3].name == " padded " and got[3].value is None and got[3].when is None
    assert got[4].name == "comma, inside" and got[4].value is None and got[4].when is None
    assert got[5].name == "line\nbreak" and got[5].value == 2000.0
    assert got[6].name == 'say "hi"' and got[6].value is None
    assert got[7].name is None and got[7].value == -200.0
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["id"] == "bigint" and dict(inferred.dtypes)["value"] == "double"


def test_catalog_reports_and_continues(spark, sf0001):
    entries = [
        ("stations", os.path.join(sf0001, "stations.parquet")),
        ("nowhere", os.path.join(sf0001, "no_such_table.parquet")),
        ("countries", os.path.join(sf0001, "countries.parquet")),
    ]
    tables, status = load_catalog(spark, entries)
    rows = {r.name: r for r in status.collect()}
    assert rows["stations"].loaded and rows["stations"].rows == spark.read.parquet(entries[0][1]).count()
    assert rows["countries"].rows == 36 and rows["countries"].error is None
    assert not rows["nowhere"].loaded and rows["nowhere"].rows is None and rows["nowhere"].error
    assert set(tables) == {"stations", "countries"}
    assert spark.table("countries").count() == 36


def test_required_inputs_name_every_missing_one(spark, sf0001):
    paths = {
        "stations": os.path.join(sf0001, "stations.parquet"),
        "gone_a": os.path.join(sf0001, "gone_a.parquet"),
        "gone_b": os.path.join(sf0001, "gone_b.parquet"),
    }
    with pytest.raises(MissingInputsError) as err:
        load_required(spark, paths)
    assert set(err.value.missing) == {"gone_a", "gone_b"}
    assert "gone_a" in str(err.value) and "gone_b" in str(err.value)
    _, counts = load_required(spark, {"stations": paths["stations"]})
    assert counts.collect()[0].name == "stations"


def test_version_store_compaction_bounds_reads(spark):
    rows = _health_rows(40, seed=5)
    df = spark.createDataFrame(rows, "record_id long, updated_at timestamp_ntz, score double")
    part = F.pmod(F.col("record_id"), F.lit(4))
    store = merge.VersionStore(spark, new_table_path(spark, "versions"), "record_id", "updated_at")
    for i in (0, 1):
        store.merge(df.filter(part == i))
    before = {r.record_id: tuple(r) for r in store.current().collect()}
    store.compact()
    assert len(merge.live_parts(merge.completed_deltas(spark, store.root))) == 1
    assert {r.record_id: tuple(r) for r in store.current().collect()} == before
    for i in (2, 3, 1):
        store.merge(df.filter(part == i))
    assert len(merge.live_parts(merge.completed_deltas(spark, store.root))) == 4
    whole = merge.VersionStore(spark, new_table_path(spark, "versions"), "record_id", "updated_at")
    whole.merge(df)
    assert {r.record_id: tuple(r) for r in store.current().collect()} == {r.record_id: tuple(r) for r in whole.current().collect()}


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\nx,1\n")
    (tmp_path / "c.csv").write_text("first,second\n2,y\n")
    schema = spark.createDataFrame([], "a long, b string").schema
    assert [tuple(read_csv(spark, str(tmp_path / f), schema).first()) for f in ("a.csv", "c.csv")] == [(1, "x"), (2, "y")]


def test_catalog_registers_names_with_blanks(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    _, status = load_catalog(spark, [("air 2023", str(tmp_path / "t"))])
    assert status.first().loaded and spark.sql("SELECT * FROM `air 2023`").count() == 3


def test_merging_again_counts_missing_keys_once(spark):
    root = new_table_path(spark, "versions")
    batch = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), (5, None, "c")], "id long, at int, name string")
    for _ in range(2):
        merge.VersionStore(spark, root, "id", "at").merge(batch)
    found = merge.VersionStore(spark, root, "id", "at").current()
    assert {tuple(r) for r in found.collect()} == {(None, 2, "b", 2), (5, None, "c", 1)}
