"""Chat formatting from the perspective of every participant.

A dialogue between several speakers gives one training text per speaker: that
speaker's turns are the assistant's, everyone else's become turns of named
users, and the mask covers what the assistant says. System turns stay as they
are and get no perspective.

Long dialogues are rendered in pieces by turn number, which many tasks share, and
then put together, so that each speaker gets the whole dialogue as one text.

Control marks that a turn or a name holds are escaped: ``<|`` becomes ``<\\|``,
and a backslash there gets another one. So no turn can pass for several, and
taking one backslash away gives the turn's own text.

Rows without a turn number come first, rows without text are empty turns, and
a missing role counts as the speaker "unknown". Repeated rows are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeriscope.storage import read_table

SYSTEM = "system"
#: Turn numbers that are rendered together.
PIECE_TURNS = 64


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _rendered(turns: Column, speaker: Column) -> Column:
    """Text of the turns, and the spans of it that ``speaker`` says."""

    def add(a: Column, t: Column) -> Column:
        own = t["role"] == speaker
        head = F.concat(
            F.when(own, "<|assistant|>\n").when(t["role"] == SYSTEM, "<|system|>\n").otherwise(F.concat(F.lit("<|user|>"), t["name"], F.lit("\n")))
        )
        said = F.concat(t["text"], F.lit("<|end|>"))
        start = a["length"] + F.length(head)
        end = start + F.length(said)
        return F.struct(
            F.concat(a["parts"], F.array(head, said, F.lit("\n"))).alias("parts"),
            F.when(own, F.concat(a["mask"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(a["mask"]).alias("mask"),
            (end + 1).alias("length"),
        )

    empty = F.struct(
        F.array().cast("array<string>").alias("parts"),
        F.array().cast("array<struct<start:int,end:int>>").alias("mask"),
        F.lit(0).alias("length"),
    )
    return F.reduce(
        turns, empty, add, lambda a: F.struct(F.array_join(a["parts"], "").alias("text"), a["mask"].alias("mask"), a["length"].alias("length"))
    )


def perspectives(turns: DataFrame) -> DataFrame:
    """One row per dialogue and speaker.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, speaker,
    n_turns, ``text`` and ``mask``: the spans, in code points with exclusive
    ends, that a model is trained to say. An empty table gives no rows.
    """
    role = F.coalesce("role", F.lit("unknown"))
    turn = F.struct(
        "turn", role.alias("role"), _escaped(F.coalesce("text", F.lit(""))).alias("text"), F.regexp_replace(_escaped(role), r"\s", " ").alias("name")
    )
    # As a struct, a missing conv_id equals another.
    turns = turns.select(F.struct("conv_id").alias("conv"), turn.alias("t"))
    whole = turns.groupBy("conv").agg(
        F.min("t.turn").alias("first"), F.collect_set(F.when(F.col("t.role") != SYSTEM, F.col("t.role"))).alias("speakers")
    )
    piece = F.coalesce(F.floor((F.col("t.turn") - F.col("first")) / PIECE_TURNS), F.lit(-1)).cast("long").alias("piece")
    pieces = turns.join(whole.select("conv", "first"), "conv").groupBy("conv", piece).agg(F.sort_array(F.collect_list("t")).alias("turns"))
    views = pieces.join(whole, "conv").select("conv", "piece", "turns", F.explode("speakers").alias("speaker"))
    rendered = views.select("conv", "piece", "speaker", F.size("turns").alias("n"), _rendered(F.col("turns"), F.col("speaker")).alias("r"))
    before = Window.partitionBy("conv", "speaker").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("r.length").over(before), F.lit(0)).cast("int")
    moved = F.transform("r.mask", lambda m: F.struct((m["start"] + F.col("shift")).alias("start"), (m["end"] + F.col("shift")).alias("end")))
    parts = rendered.withColumn("shift", shift).select("conv", "speaker", "n", F.struct("piece", "r.text", moved.alias("mask")).alias("part"))
    joined = parts.groupBy("conv", "speaker").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"))
    return joined.select("conv.conv_id", "speaker", "n_turns", F.array_join("parts.text", "").alias("text"), F.flatten("parts.mask").alias("mask"))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as seen by each of its speakers."""
    return perspectives(read_table(spark, sf_dir, "conversations"))
