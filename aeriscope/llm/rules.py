"""Quality rules that vote, combined by weak supervision.

Each rule looks at one signal of a text and votes good, bad or abstains.
Expectation-maximisation over the observed vote patterns estimates how often
each rule is right for good and for bad texts; a text's posterior probability
of being good then decides, instead of asking that every rule passes.

Everything here is a DataFrame expression. The only thing aggregated over the
corpus is the number of texts per vote pattern, of which there are at most
3 ** (number of rules).

Null texts count as empty. Rows are judged one by one, so repeated rows get
equal results; extra columns are kept and an empty table gives an empty
result. A column of the input named like a signal is replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.storage import new_table_path, read_table, write_table

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name -> (bad when, good when) over the signal columns; neither: abstain.
#: A text without repetition isn't good for that alone, so those rules never vote good.
RULES = {
    "length": ("n_words < 10", "n_words >= 30"),
    "word_size": ("word_chars < 2 * n_words OR word_chars > 15 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "clutter": ("50 * n_symbols > word_chars", "200 * n_symbols <= word_chars"),
    "lines": ("10 * n_dup_lines > 3 * n_lines", "false"),
    "repeats": ("100 * n_repeat_words > 20 * n_words", "false"),
    "variety": ("n_words >= 50 AND 5 * n_distinct < n_words", "false"),
}


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def signals(docs: DataFrame) -> DataFrame:
    """Add the signal columns, as longs, to the columns of ``docs``.

    ``n_repeat_words`` counts the words inside five-word windows that occur at
    least twice in the text. Windows are compared by a 64-bit hash whose low
    bits give way to the window's position, so one sort brings equal windows
    together.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in SIGNALS]
    text = F.coalesce(F.col("text"), F.lit(""))
    body = F.btrim(text, F.lit(SPACES))
    words = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, SPACE_RUN))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    step = docs.select(
        *kept,
        F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
        lines.alias("_lines"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
    )
    words, n = F.col("_words"), F.size("_words")
    windows = F.when(
        n >= WINDOW,
        F.transform(
            F.slice(words, F.lit(1), n - WINDOW + 1),
            lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))),
        ),
    ).otherwise(F.array().cast("array<long>"))
    step = step.select(
        *kept,
        n.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        windows.alias("_windows"),
        # A power of two above every position.
        F.expr("shiftleft(1L, length(bin(size(_words))))").alias("_room"),
    )
    carried = [*kept, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_distinct"]
    room = F.col("_room")
    step = step.select(
        *carried,
        "_room",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long")))),
        )
        .otherwise(F.array().cast("array<long>"))
        .alias("_sorted"),
    )
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(-room) == 0, F.lit(False))
    ordered = F.col("_sorted")
    repeated = F.filter(
        ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1))
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(room - 1)))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW).cast("long"), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )
    return step.select(*carried, covered.alias("n_repeat_words"))


SIGNALS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_distinct", "n_repeat_words")


def votes() -> Column:
    """One vote per rule: 1 good, -1 bad, 0 abstains."""
    return F.array(*(F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END") for bad, good in RULES.values()))


def _log_odds(state: Column, pattern: Column) -> Column:
    """Log-odds that a text with these votes is good.

    ``state.good[j]`` and ``state.bad[j]`` are the probabilities that rule j,
    when it votes, votes good for a good and for a bad text.
    """
    total = F.log(state["prior"]) - F.log(1 - state["prior"])
    for j in range(len(RULES)):
        g, b, vote = state["good"][j], state["bad"][j], pattern[j]
        total = total + F.when(vote == 1, F.log(g) - F.log(b)).when(vote == -1, F.log(1 - g) - F.log(1 - b)).otherwise(0.0)
    return total


def estimate(scored: DataFrame, rounds: int = 30) -> dict:
    """Fit the rules' accuracies by expectation-maximisation.

    ``scored`` has a ``votes`` column. Estimates start from rules that are
    right nine times in ten and are smoothed by ten imagined votes that agree
    with that start, so a rule that never votes keeps it. An empty table gives
    the start itself.
    """
    start = F.struct(
        F.lit(0.9).alias("prior"),
        F.array(*[F.lit(0.9)] * len(RULES)).alias("good"),
        F.array(*[F.lit(0.1)] * len(RULES)).alias("bad"),
    )

    def step(state: Column, _: Column) -> Column:
        # A pattern with its count and the share of it held to be good.
        held = F.transform(
            F.col("patterns"),
            lambda p: F.struct(
                p["votes"].alias("votes"),
                p["n"].alias("n"),
                (p["n"] / (1 + F.exp(-_log_odds(state, p["votes"])))).alias("good"),
            ),
        )

        def update(held: Column) -> Column:
            total = lambda f: F.aggregate(held, F.lit(0.0), lambda a, p: a + f(p))
            good, bad = [], []
            for j in range(len(RULES)):
                voted = lambda p, j=j: F.when(p["votes"][j] != 0, 1.0).otherwise(0.0)
                up = lambda p, j=j: F.when(p["votes"][j] == 1, 1.0).otherwise(0.0)
                good.append((total(lambda p: up(p) * p["good"]) + 9) / (total(lambda p: voted(p) * p["good"]) + 10))
                bad.append(
                    (total(lambda p: up(p) * (p["n"] - p["good"])) + 1) / (total(lambda p: voted(p) * (p["n"] - p["good"])) + 10)
                )
            prior = (total(lambda p: p["good"]) + 9) / (total(lambda p: p["n"]) + 10)
            return F.struct(prior.alias("prior"), F.array(*good).alias("good"), F.array(*bad).alias("bad"))

        # A one-element array binds the weighted patterns to a name.
        return F.transform(F.array(held), update)[0]

    fitted = (
        scored.groupBy("votes")
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
        .agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
        .select(F.reduce(F.sequence(F.lit(1), F.lit(rounds)), start, step).alias("state"))
        .first()["state"]
    )
    return {"prior": fitted["prior"], "good": list(fitted["good"]), "bad": list(fitted["bad"])}


def judge(judged: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``quality`` (the posterior), ``base_failed`` and ``kept`` to signals.

    ``base_failed`` marks texts of under ten words or with over a fifth of
    their words in repeated windows; they are not kept whatever the rules say.
    """
    judged = judged.withColumn("votes", votes())
    model = estimate(judged)
    state = F.struct(
        F.lit(model["prior"]).alias("prior"),
        F.array(*map(F.lit, model["good"])).alias("good"),
        F.array(*map(F.lit, model["bad"])).alias("bad"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        judged.withColumn("quality", 1 / (1 + F.exp(-_log_odds(state, F.col("votes")))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= least))
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the rules keep.

    The rows are written with their signals, so that every text is measured once.
    They travel as a whole, so their columns keep their names and values.
    """
    rows = docs.select(F.struct(*[F.col(quote(c)) for c in docs.columns]).alias("row"), "text")
    measured = write_table(signals(rows).drop("text"), new_table_path(spark, "measured-documents"))
    return judge(measured).filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality signals and verdict of every document.

    The signals are a few numbers per text; they are written once, so that
    fitting the model doesn't read the texts a second time.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    measured = write_table(signals(docs).drop("text"), new_table_path(spark, "quality-signals"))
    return judge(measured).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )
