"""Personal data in texts: patterns, checksums and context.

Patterns propose spans. A validator confirms those that carry a checksum
(Luhn for payment cards, mod 97 for bank accounts) or a range (address parts).
Every kind has a starting score; words near the span raise it, and spans under
the threshold are left out. E-mail and network addresses, cards and
international phone numbers pass by themselves; national id numbers and local
phone numbers need a telling word nearby, as their patterns also fit others.

Null texts count as empty, rows are judged one by one, and extra columns are
kept (but for one named like an added column).
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.storage import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")
#: Starting score of each kind; context adds ``CONTEXT_GAIN``.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3, "local_phone": 0.3}
CONTEXT_GAIN, LEAST_SCORE, CONTEXT_CHARS = 0.3, 0.5, 40
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write)"),
    "ip": re.compile(r"(?i)\b(ip|address|server|host)\b"),
    "card": re.compile(r"(?i)\b(card|visa|credit|debit|payment)"),
    "phone": re.compile(r"(?i)\b(phone|call|tel|mobile|fax)"),
    "iban": re.compile(r"(?i)\b(iban|account|bank)"),
    "national_id": re.compile(r"(?i)\b(ssn|social security|national id)"),
    "local_phone": re.compile(r"(?i)\b(phone|call|tel|mobile|fax)"),
}

LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its first digit: later ones fail alike.
FIRST_DIGIT = r"[0-9](?<![0-9][0-9])"
ADDRESS = re.compile(FIRST_DIGIT + r"[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(FIRST_DIGIT + r"(?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looked for at every start, as one account can follow another or a word like it.
ACCOUNT = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)", re.A)
NATIONAL_ID = re.compile(FIRST_DIGIT + r"[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
DIGIT = re.compile("[0-9]")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the digits' last one is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number leaves 1 when divided by 97."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank account numbers.

    Words and numbers that follow an account can look like more of its groups.
    They are dropped one by one until the check digits fit.
    """
    free = 0
    for m in ACCOUNT.finditer(text):
        account = m[1] if m.start() >= free else ""
        while account and not mod97(account):
            account = account.rpartition(" ")[0]
        if account:
            free = m.start() + len(account)
            yield m.start(), free


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, looked for around each @ sign.

    What stands before an @ is only read once, so long texts without one cost
    no more than their length.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans with their kind, before scoring."""
    for a, b in emails(text):
        yield "email", a, b
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits(m[0])) <= 15:
                yield "phone", *m.span()
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                yield "ip", *m.span()
        for m in CARD.finditer(text):
            number = digits(m[0])
            if len(number) <= 19 and luhn(number):
                yield "card", *m.span()
        for a, b in accounts(text):
            yield "iban", a, b
        for m in NATIONAL_ID.finditer(text):
            yield "national_id", *m.span()
        for m in LOCAL_PHONE.finditer(text):
            yield "local_phone", *m.span()


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind as in :data:`KINDS`, then by start."""
    out = []
    for kind, a, b in proposed(text):
        near = text[max(0, a - CONTEXT_CHARS) : a] + " " + text[b : b + CONTEXT_CHARS]
        score = min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(CONTEXT[kind].search(near)))
        if score >= LEAST_SCORE:
            out.append((kind, a, b, score))
    base = sorted((a, b) for kind, a, b, _ in out if kind in KINDS[:4])
    starts, reach = [a for a, _ in base], list(accumulate((b for _, b in base), max))
    # A number inside one that is found already isn't another one.
    inside = lambda a, b: (k := bisect_right(starts, a)) > 0 and reach[k - 1] >= b
    out = [s for s in out if s[0] in KINDS[:4] or not inside(s[1], s[2])]
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


SPAN = "struct<kind:string, start:int, end:int, score:double>"


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``personal``, an array of spans."""
    kept = [f for f in docs.schema if f.name not in ("text", "personal")]
    names = [f.name for f in kept]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = [
                    [dict(zip(("kind", "start", "end", "score"), s)) for s in spans(t.as_py() or "")] for t in batch.column("text")
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names), pa.array(found, kind)], [*names, "personal"]
                )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.select(*(f"`{n}`" for n in names), "text").mapInArrow(scan, ", ".join([*fields, f"personal array<{SPAN}>"]))


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans."""
    found = with_spans(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("personal", lambda s: s["kind"].isin(*KINDS[:4]))
    return found.select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans")
    )
