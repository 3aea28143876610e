"""Secrets in texts: known key formats, and tokens that look randomly drawn.

Three patterns find assigned passwords, access key ids and long hexadecimal
runs. Beyond them, every long token is tested for randomness: its encoding is
inferred from its characters, and four tests ask whether characters drawn
evenly from that alphabet would look like it: a chi-squared test of the
character counts, a runs test about the middle of the alphabet, a test of the
correlation between neighbours, and a test of how many neighbours are letter
pairs that are common in written language. The last one tells long words, names
and paths, which may use their letters quite evenly. The scores combine into one
p-value.

Ordinary long words fail these tests. Which failures count is decided by
controlling the false-discovery rate, here the share of truly random tokens
among those dismissed as ordinary. Short tokens carry little evidence, so each
encoding and length class has its own threshold, taken from the counts of all
p-values in the corpus.

Everything is a DataFrame expression. Null texts count as empty, rows are
judged one by one, and extra columns are kept. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.storage import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encoding -> (alphabet in order of value, what a token in it must look like).
#: The first that fits counts. Characters outside the alphabet only separate.
ENCODINGS = {
    "hex": ("0123456789abcdef", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$"),
    "upper hex": ("0123456789ABCDEF", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"),
    "base32": (_UPPER + "234567", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$"),
    "base36": (_DIGITS + _LOWER, r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$"),
    "upper base36": (_DIGITS + _UPPER, r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$"),
    "base64": (_UPPER + _LOWER + _DIGITS + "+/", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$"),
    "parted hex": ("0123456789abcdef", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f+/_-]+$"),
    "parted upper hex": ("0123456789ABCDEF", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F+/_-]+$"),
    "parted base36": (_DIGITS + _LOWER, r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z+/_-]+$"),
    "parted upper base36": (_DIGITS + _UPPER, r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z+/_-]+$"),
    "digits": (_DIGITS, r"^(?=.*[0-9])[0-9+/_-]+$"),
    "lower": (_LOWER, r"^(?=.*[a-z])[a-z+/_-]+$"),
    "upper": (_UPPER, r"^(?=.*[A-Z])[A-Z+/_-]+$"),
    "letters": (_UPPER + _LOWER, r"^(?=.*[A-Za-z])[A-Za-z+/_-]+$"),
}
#: Common letter pairs of English, French, German, Spanish and their neighbours.
COMMON_PAIRS = (
    "al an ar as at be ca ce ch co de di ec ed ei el em en er es et ge ha he ho ic ie il in io is it la le li ll lo ma me mi na nd ne ng "
    "ni no nt ol om on or os ou pa pe po pr qu ra re ri ro rs rt se sh si so ss st ta te th ti to tr ue un ur us ve vi"
).split()
LENGTHS = (32, 64)
BINS = 200


def found(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as array<struct<start, end, token>>, in code points.

    The pieces between matches and the matches themselves, laid end to end,
    give each match its place.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    located = F.reduce(
        F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("token")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,token:string>>").alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["gap"]) + F.coalesce(F.length(m["token"]), F.lit(0))).alias("at"),
            F.when(m["token"].isNull(), a["spans"])
            .otherwise(
                F.concat(
                    a["spans"],
                    F.array(
                        F.struct(
                            (a["at"] + F.length(m["gap"])).alias("start"),
                            (a["at"] + F.length(m["gap"]) + F.length(m["token"])).alias("end"),
                            m["token"].alias("token"),
                        )
                    ),
                )
            )
            .alias("spans"),
        ),
        lambda a: a["spans"],
    )
    none = F.array().cast("array<struct<start:int,end:int,token:string>>")
    return F.when(text.rlike(pattern), located).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, to about 0.0002."""
    x = F.abs(z)
    t = 1 / (1 + 0.33267 * x)
    tail = F.exp(-x * x / 2) / 2.50662827463 * (0.4361836 * t - 0.1201676 * t * t + 0.937298 * t * t * t)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def common_share(alphabet: str) -> float:
    """Share of common pairs among neighbouring letters drawn evenly from ``alphabet``."""
    letters = [c for c in alphabet.lower() if c.isalpha()]
    return max(0.01, sum(a + b in COMMON_PAIRS for a in letters for b in letters) / max(1, len(letters)) ** 2)


def _common_pairs(token: Column, usual: Column) -> Column:
    """Bound on the chance of as many common letter pairs as ``token`` has."""
    lowered = F.lower(token)
    pairs = F.regexp_count(lowered, F.lit("(?=[a-z]{2})"))
    share = F.regexp_count(lowered, F.lit(f"(?={'|'.join(COMMON_PAIRS)})")) / pairs
    # The chance falls with the divergence between the found and the usual share.
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    return F.when((pairs > 0) & (share > usual), F.exp(-pairs * (share * F.log(share / usual) + rest))).otherwise(1.0)


def _evidence(token: Column, alphabet: Column, usual: Column) -> Column:
    """p-value of ``token`` as characters drawn evenly from ``alphabet``."""
    plain = F.translate(token, "-_", "+/")

    def test(drawn: Column) -> Column:
        values, size, n = drawn["values"], drawn["size"], drawn["n"]
        total = lambda f: F.aggregate(values, F.lit(0.0), lambda a, v: a + f(v))
        squares = F.aggregate(
            F.array_distinct(values),
            F.lit(0.0),
            lambda a, v: a + F.pow(F.size(F.filter(values, lambda w: w == v)).cast("double"), F.lit(2.0)),
        )
        # The cube root of chi-squared over its mean is close to normal.
        free = size - 1
        even = (F.pow((squares * size / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5
        neighbours = F.arrays_zip(
            F.slice(values, F.lit(1), F.size(values) - 1).alias("a"), F.slice(values, F.lit(2), F.size(values) - 1).alias("b")
        )
        middle = size / 2
        changes = F.aggregate(
            neighbours, F.lit(0.0), lambda s, p: s + F.when((p["a"] < middle) != (p["b"] < middle), 1.0).otherwise(0.0)
        )
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        mean = (size - 1) / 2
        spread = (size * size - 1) / 12
        serial = F.aggregate(neighbours, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean)) / spread / F.sqrt(n - 1)
        # Unevenness and common pairs only count upwards, the other two either way.
        sides = [_normal_tail(even), 2 * _normal_tail(F.abs(runs)), 2 * _normal_tail(F.abs(serial)), _common_pairs(token, usual)]
        return F.least(F.lit(1.0), len(sides) * F.least(*sides))

    values = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c).cast("double") - 1)
    values = F.filter(values, lambda v: v >= 0)
    sized = lambda v: F.struct(v.alias("values"), F.length(alphabet).cast("double").alias("size"), F.size(v).cast("double").alias("n"))
    return F.transform(F.transform(F.array(values), sized), test)[0]


def _class(token: Column, name: Column) -> Column:
    length = F.length(token)
    step = F.lit(str(len(LENGTHS)))
    for k, most in reversed(list(enumerate(LENGTHS))):
        step = F.when(length < most, F.lit(str(k))).otherwise(step)
    return F.concat(name, F.lit(":"), step)


def random_candidates(text: Column) -> Column:
    """Long tokens with a letter or digit: array<struct<start, end, class, bin>>.

    ``class`` names encoding and length class. ``bin`` is the p-value on a
    logarithmic scale, 0 for 1 and ``BINS`` for 1e-20 and less.
    """

    def fitting(span: Column) -> Column:
        encoding = F.lit(None)
        for name, (alphabet, shape) in reversed(ENCODINGS.items()):
            fits = F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet"), F.lit(common_share(alphabet)).alias("usual"))
            encoding = F.when(span["token"].rlike(shape), fits).otherwise(encoding)
        return F.struct(span.alias("span"), encoding.alias("encoding"))

    def judged(t: Column) -> Column:
        span, encoding = t["span"], t["encoding"]
        p = _evidence(span["token"], encoding["alphabet"], encoding["usual"])
        bin_ = F.floor(-F.log10(F.greatest(p, F.lit(1e-20))) * (BINS / 20)).cast("int")
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), _class(span["token"], encoding["name"]).alias("class"), bin_.alias("bin")
        )

    known = F.filter(F.transform(found(text, TOKEN), fitting), lambda t: t["encoding"].isNotNull())
    return F.transform(known, judged)


def dismissal_bins(docs: DataFrame, rate: float = 0.05) -> dict[str, int]:
    """For each class, the least bin whose tokens are dismissed as ordinary.

    This is the step-up rule for the false-discovery rate on binned p-values:
    p-values up to p may go if p times all tokens is at most ``rate`` times the
    tokens at or below p. Classes and bins are few whatever the corpus holds.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = (
        docs.filter(text.rlike(TOKEN))
        .select(F.explode(random_candidates(text)).alias("t"))
        .groupBy("t.class", "t.bin")
        .count()
    )
    by_class = counts.groupBy("class").agg(F.sum("count").alias("n"), F.collect_list(F.struct("bin", "count")).alias("bins"))
    at_most = lambda b: F.aggregate(
        "bins", F.lit(0).cast("long"), lambda a, x: a + F.when(x["bin"] >= b, x["count"]).otherwise(F.lit(0).cast("long"))
    )
    passing = F.filter(
        F.transform("bins", lambda x: x["bin"]),
        lambda b: F.pow(F.lit(10.0), -b * (20 / BINS)) * F.col("n") <= rate * at_most(b),
    )
    rows = by_class.select("class", F.array_min(passing).alias("bin")).collect()
    return {r["class"]: r["bin"] for r in rows if r["bin"] is not None}


def with_spans(docs: DataFrame, rate: float = 0.05, name: str = "secrets") -> DataFrame:
    """Add ``name``: array<struct<start, rank, end>> by start, then kind.

    ``rank`` indexes :data:`KINDS`. Positions are code points, ends exclusive.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    limits = dismissal_bins(docs, rate)

    def least_bin(name: Column) -> Column:
        least = F.lit(BINS + 1)
        for known, bin_ in limits.items():
            least = F.when(name == known, bin_).otherwise(least)
        return least

    as_kind = lambda spans, rank: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))
    )
    long_enough = F.filter(
        found(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["token"], f"^{ASSIGN}", 2)) >= 6
    )
    spans = F.concat(
        as_kind(long_enough, 0),
        as_kind(F.filter(found(text, ACCESS), lambda s: F.length(s["token"]) >= 20), 1),
        as_kind(found(text, HEX), 2),
        as_kind(F.filter(random_candidates(text), lambda s: s["bin"] < least_bin(s["class"])), 3),
    )
    return docs.withColumn(name, F.sort_array(spans))


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans give one."""
    out = F.reduce(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["kept"])
            .otherwise(F.concat(a["kept"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask)))
            .alias("kept"),
        ),
        lambda a: F.concat(a["kept"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, out).otherwise(text)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their secrets masked; ``n_chars`` follows the text."""
    name = "spans"
    while name in docs.columns:
        name += "_"
    spotted = with_spans(docs, name=name).withColumn("text", masked(F.col("text"), F.col(name)))
    if "n_chars" in docs.columns:
        changed = F.size(name) > 0
        spotted = spotted.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return spotted.select(*(F.col(quote(c)) for c in docs.columns))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    of = lambda rank: F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")
    return with_spans(docs).select(
        "doc_id",
        of(0).alias("n_assign"),
        of(1).alias("n_access"),
        of(2).alias("n_hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
