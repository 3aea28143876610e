"""The stages of the corpus pipeline on small made-up documents, and all of them together."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aeriscope.llm import rules, secret_scan, setjoin, winnow
from support import bytes_shuffled

#: Names that the operators use themselves, as extra columns.
CLASHING = ("_words", "quality", "secrets", "row", "place", "group", "_row", "votes", "spans", "n_words")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


def text_of(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 8))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), *CLASHING) for i, t in rows], SCHEMA).repartition(3)


def kept(stage, spark, rows, folder=""):
    docs = table(spark, rows)
    found = stage(spark, docs, str(folder))
    assert found.columns == docs.columns
    out = found.collect()
    assert all(tuple(r)[5:] == CLASHING for r in out)
    assert stage(spark, docs.limit(0), str(folder)).count() == 0
    return Counter((r["doc_id"], r["text"]) for r in out)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    items = [(f"i{k}", text_of(900 + k, 30)) for k in range(5)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_stage_keeps_columns(spark):
    rows = [(k % 3 or None, text_of(k)) for k in range(30)] + [(1, "too short"), (None, None)]
    assert kept(rules.keep_good, spark, rows) == Counter(rows[:30])


def test_near_copies_leave_one_document(spark):
    one, near, other = text_of(1), text_of(1) + " more", text_of(2)
    rows = [(5, one)] * 5 + [(5, other), (None, near), (9, one), (None, text_of(3)), (None, text_of(4)), (3, None), (3, "")]
    found = kept(setjoin.keep_one_of_each, spark, rows)
    assert found == Counter([(5, one), (5, other), (None, text_of(3)), (None, text_of(4)), (3, None), (3, "")])


def test_only_contaminated_rows_go(spark, folder):
    bad = "see " + text_of(901, 30)
    rows = [(None, bad), (None, text_of(1)), (5, bad), (5, text_of(2)), (6, text_of(2)), (7, None)]
    assert kept(winnow.drop_contaminated, spark, rows, folder) == Counter(r for r in rows if r[1] != bad)


@pytest.mark.parametrize("stage", [setjoin.keep_one_of_each, winnow.drop_contaminated])
def test_texts_that_match_nothing_are_not_shuffled(spark, folder, stage):
    rows = [(k, text_of(k, 300)) for k in range(100)] + [(100, text_of(3, 300)), (101, text_of(901, 30))]
    docs = table(spark, rows).localCheckpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = stage(spark, docs, str(folder))
        assert len(out.collect()) == 101
        assert bytes_shuffled(out) < 0.1 * sum(len(text) for _, text in rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_masking_changes_only_secrets(spark):
    """The password is made up."""
    rows = [(1, 'password = "hunter2222" ok'), (1, text_of(1)), (None, None)]
    assert kept(secret_scan.mask_secrets, spark, rows) == Counter([(1, '[secret]" ok'), rows[1], rows[2]])


def test_pipeline_end_to_end(spark, folder):
    clean = [(k, text_of(k)) for k in range(20)]
    rows = clean + [(100, text_of(3) + " again"), (101, "short"), (102, text_of(902, 30)), (None, text_of(50)), (19, text_of(51))]
    table(spark, rows).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, str(folder))
    assert Counter(r["doc_id"] for r in found.select("doc_id").collect()) == Counter([*range(20), None, 19])
