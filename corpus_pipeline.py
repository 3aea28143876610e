"""Preparation of a text corpus for training, stage by stage.

Low-quality documents go, one document of each group of near copies stays,
documents with benchmark text go, secrets are masked, and what is left is
encoded. Every stage works on what the one before it kept. Its result is
written to the session's shared folder and read again, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeriscope.llm import bpe, rules, secret_scan, setjoin, winnow
from aeriscope.storage import new_table_path, read_table, write_table

STAGES = [
    ("quality rules", rules.keep_good),
    ("near copies", setjoin.keep_one_of_each),
    ("benchmark decontamination", winnow.drop_contaminated),
    ("secret masking", secret_scan.mask_secrets),
    ("encoding", bpe.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_table_path(spark, name.replace(" ", "-")))
    return docs
