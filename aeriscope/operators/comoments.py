"""Co-moments of column pairs as small states that merge.

A state says, for one pair of columns (x, y) and the rows where both have a
value: how many rows, both means, the sums of squared and crossed deviations
from them, and both ranges. Two states merge into the state of all their rows,
so correlations and fitted lines of any number of pairs come from one pass:
every task keeps one state per group and pair, and Spark merges the tasks'.

States also combine across a join: see :func:`joined_states`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriscope.functions.names import quote

SUMS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")
RANGES = ("low_x", "high_x", "low_y", "high_y")
STATE = SUMS + RANGES
#: States that a task keeps before it hands them on.
HELD_STATES = 1 << 18


def _merged(states: dict[str, np.ndarray], first: np.ndarray) -> dict[str, np.ndarray]:
    """Merge runs of states, each from its place in ``first`` to the next one.

    Arrays have a row per state and a column per pair.
    """
    add = lambda values: np.add.reduceat(values, first, axis=0)
    n = add(states["n"])
    counts = np.diff(np.append(first, len(states["n"])))
    out, off = {"n": n}, {}
    for side in "xy":
        mean = add(states["n"] * states[f"mean_{side}"]) / np.maximum(n, 1)
        off[side] = states[f"mean_{side}"] - np.repeat(mean, counts, axis=0)
        out[f"mean_{side}"] = mean
        out[f"low_{side}"] = np.minimum.reduceat(states[f"low_{side}"], first, axis=0)
        out[f"high_{side}"] = np.maximum.reduceat(states[f"high_{side}"], first, axis=0)
    for a, b in ("xx", "yy", "xy"):
        out[f"s{a}{b}"] = add(states[f"s{a}{b}"] + states["n"] * off[a] * off[b])
    return out


def _row_states(values: np.ndarray, valid: np.ndarray, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Every row as a state of one row, or of none where a value is missing."""
    both = valid[:, x] & valid[:, y]
    out = {"n": both.astype(float), **{s: np.zeros(both.shape) for s in ("sxx", "syy", "sxy")}}
    for side, at in (("x", x), ("y", y)):
        out[f"mean_{side}"] = np.where(both, values[:, at], 0.0)
        out[f"low_{side}"] = np.where(both, values[:, at], np.inf)
        out[f"high_{side}"] = np.where(both, values[:, at], -np.inf)
    return out


def _groups(keys: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows by key, where each key's run starts, and a row of each key."""
    code = np.zeros(keys.num_rows, np.int64)
    for column in keys.columns:
        own = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode").indices.to_numpy()
        code = np.unique(code * (own.max(initial=0) + 1) + own, return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    first = np.flatnonzero(np.diff(code[order], prepend=-1))
    return order, first, order[first]


def pair_states(df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """States of each group and pair: the keys ``by``, ``pair`` (its index) and the state.

    Each task works through its rows once and returns at most a few states per
    group and pair; merge them with :func:`merged_states`.
    """
    by, cols = list(by), sorted({c for pair in pairs for c in pair})
    x, y = (np.array([cols.index(pair[k]) for pair in pairs]) for k in (0, 1))
    keys = [f"key{i}" for i in range(len(by))]

    def handed_on(held_keys: pa.Table, held: dict[str, np.ndarray]) -> pa.RecordBatch:
        groups = len(held["n"])
        row = pa.array(np.repeat(np.arange(groups), len(pairs)))
        made = [pa.array(np.tile(np.arange(len(pairs), dtype=np.int32), groups)), pa.array(held["n"].ravel().astype(np.int64))]
        made += [pa.array(held[s].ravel()) for s in STATE[1:]]
        own = [held_keys.column(k).combine_chunks().take(row) for k in keys]
        return pa.RecordBatch.from_arrays([*own, *made], [*keys, "pair", *STATE])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                own = [batch.column(f"col{i}") for i in range(len(cols))]
                valid = np.array([c.is_valid().to_numpy(zero_copy_only=False) for c in own]).T
                values = np.array([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in own]).T
                states = _row_states(values, valid, x, y)
                rows = pa.table({"one": np.zeros(batch.num_rows, np.int8), **{k: batch.column(k) for k in keys}})
                if held is not None:
                    rows = pa.concat_tables([held_keys, rows])
                    states = {s: np.concatenate([held[s], states[s]]) for s in STATE}
                order, first, one = _groups(rows)
                held = _merged({s: v[order] for s, v in states.items()}, first)
                held_keys = rows.take(pa.array(one))
                if held["n"].size > HELD_STATES:
                    yield handed_on(held_keys, held)
                    held = None
        if held is not None:
            yield handed_on(held_keys, held)

    kinds = [df.select(quote(b)).schema[0].dataType.simpleString() for b in by]
    schema = ", ".join([*(f"{k} {t}" for k, t in zip(keys, kinds)), "pair int, n long", *(f"{s} double" for s in STATE[1:])])
    named = [F.col(quote(c)).cast("double").alias(f"col{i}") for i, c in enumerate(cols)]
    rows = df.select(*[F.col(quote(b)).alias(k) for b, k in zip(by, keys)], *named)
    found = rows.mapInArrow(scan, schema)
    return found.select(*[F.col(k).alias(b) for b, k in zip(by, keys)], "pair", *STATE)


def merged_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One state per value of ``keys``.

    A key's states are merged in two steps, so that none gathers them all.
    """
    part = F.spark_partition_id() % 256
    return _merge_once(_merge_once(states.withColumn("_part", part), [*keys, "_part"]), keys)


def _merge_once(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    def added(a: Column, b: Column) -> Column:
        n = a["n"] + b["n"]
        share = F.when(n > 0, b["n"] / n).otherwise(F.lit(0.0))
        dx, dy = b["mean_x"] - a["mean_x"], b["mean_y"] - a["mean_y"]
        cross = lambda s, d, e: (a[s] + b[s] + a["n"] * share * d * e).alias(s)
        return F.struct(
            n.alias("n"),
            (a["mean_x"] + share * dx).alias("mean_x"),
            (a["mean_y"] + share * dy).alias("mean_y"),
            cross("sxx", dx, dx),
            cross("syy", dy, dy),
            cross("sxy", dx, dy),
        )

    zero = F.struct(F.lit(0).cast("long").alias("n"), *[F.lit(0.0).alias(s) for s in SUMS[1:]])
    gathered = states.groupBy(*[quote(k) for k in keys]).agg(
        F.sort_array(F.collect_list(F.struct(*SUMS))).alias("_states"),
        *[(F.min if s.startswith("low") else F.max)(s).alias(s) for s in RANGES],
    )
    merged = gathered.withColumn("_state", F.aggregate("_states", zero, added))
    return merged.select(*[quote(k) for k in keys], *[F.col("_state")[s].alias(s) for s in SUMS], *RANGES)


def joined_states(left: DataFrame, right: DataFrame, on: str, xs: Sequence[str], ys: Sequence[str]) -> DataFrame:
    """States of every x of ``left`` with every y of ``right`` over an inner join.

    Where a key occurs a times on the left and b times on the right, the join has
    a * b rows. They are never built: each side is reduced to one row per key, and
    within a key every x meets every y equally often, so the crossed deviations
    from the key's means cancel out. Columns must have no nulls. Returns x, y
    (column names), the key and the state.
    """

    def reduced(df: DataFrame, cols: Sequence[str], side: str) -> DataFrame:
        one = df.groupBy(F.col(quote(on)).alias("_key")).agg(
            F.count(F.lit(1)).alias(f"_n{side}"),
            *[
                F.struct(
                    F.lit(c).alias("name"),
                    F.avg(v).alias("mean"),
                    (F.var_pop(v) * F.count(v)).alias("squares"),
                    F.min(v).alias("low"),
                    F.max(v).alias("high"),
                ).alias(f"_{side}{i}")
                for i, c in enumerate(cols)
                for v in [F.col(quote(c)).cast("double")]
            ],
        )
        return one.select("_key", f"_n{side}", F.array(*[f"_{side}{i}" for i in range(len(cols))]).alias(f"_{side}s"))

    met = reduced(left, xs, "x").join(reduced(right, ys, "y"), "_key")
    met = met.select("_key", "_nx", "_ny", F.explode("_xs").alias("_x"), "_ys").withColumn("_y", F.explode("_ys"))
    x, y = F.col("_x"), F.col("_y")
    return met.select(
        x["name"].alias("x"),
        y["name"].alias("y"),
        F.col("_key").alias(on),
        (F.col("_nx") * F.col("_ny")).alias("n"),
        x["mean"].alias("mean_x"),
        y["mean"].alias("mean_y"),
        (x["squares"] * F.col("_ny")).alias("sxx"),
        (y["squares"] * F.col("_nx")).alias("syy"),
        F.lit(0.0).alias("sxy"),
        *[s[end].alias(f"{end}_{side}") for side, s in (("x", x), ("y", y)) for end in ("low", "high")],
    )
