"""Find personal data: patterns propose spans, checksums confirm them, context words adjust the score.

Kinds found by pattern and check alone: e-mail addresses, IPv4 addresses, payment cards (Luhn)
and international phone numbers. Two more need evidence beyond the pattern: bank accounts
(``iban``, confirmed by the mod-97 checksum) and phone numbers without a country code
(``local_phone``, accepted only when a word such as "call" or "phone" stands close by).

Each document is scanned once, in linear time also for very long runs of digits or of
e-mail characters. Defined results: a null text is empty; an empty text has no spans; every row
gives one row, so repeated rows repeat their result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
BASE_KINDS = KINDS[:4]

#: Confidence of a confirmed match without any context, and what a context word near it adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_BONUS = 0.3
#: Spans of the kinds that pattern and check alone don't settle count from this score on.
ACCEPT = 0.5
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax"),
}
CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE) for kind, words in CONTEXT_WORDS.items()}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits can only match from its start, so later starts are ruled out at once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: How many characters an account number has, by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """Country code and check digits go last, letters become 10 to 35, and the number leaves 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@``, look back over the local part and on over the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _account_end(run: str) -> int:
    """Where the account number at the start of a run of capitals and digits ends, or 0 if there is none.

    Words after the number can look like more of it. The country tells its length; without a known
    one, the longest that passes the check counts.
    """
    lengths = {end: end - run.count(" ", 0, end) for end in [len(run), *(i for i in range(len(run) - 1, 0, -1) if run[i] == " ")]}
    known = ACCOUNT_LENGTHS.get(run[:2])
    likely = [end for end, length in lengths.items() if length == known or (known is None and 15 <= length <= 34)]
    return next((end for end in [*likely, len(run)] if lengths[end] >= 15 and passes_mod97(run[:end].replace(" ", ""))), 0)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """After a run without a number, the next one may begin at any later word of it."""
    m = IBAN.search(text)
    while m:
        end = _account_end(m[0])
        if end:
            yield m.start(), m.start() + end
        m = IBAN.search(text, m.start() + (end or 4))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[int, int, int, float]]:
    """All spans as (start, end, index in KINDS, score), by start and kind; code points, end exclusive."""
    found = [(s, e, 0) for s, e in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), m.end(), 3))
    found += [(s, e, 4) for s, e in _accounts(text)]
    for m in LOCAL_PHONE.finditer(text):
        found.append((m.start(), m.end(), 5))
    scored = []
    for start, end, kind in found:
        near = CONTEXT[KINDS[kind]]
        context = near.search(text, max(0, start - CONTEXT_CHARS), start) or near.search(text, end, end + CONTEXT_CHARS)
        score = min(1.0, SCORES[KINDS[kind]] + CONTEXT_BONUS * bool(context))
        if kind < len(BASE_KINDS) or score >= ACCEPT:
            scored.append((start, end, kind, score))
    return sorted(scored, key=lambda s: (s[0], s[2], s[1]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row for each document: doc_id and ``found``, an array of (kind, start, end, score)."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": s, "end": e, "score": x} for s, e, k, x in find_spans(text or "")]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, found array<struct<kind: string, start: long, end: long, score: double>>"
    )


def span_digests(found: DataFrame) -> DataFrame:
    """Counts for each kind, and the spans written as ``kind:start:end``, joined by commas."""
    written = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    base_written = F.transform(base, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(F.array_join(base_written, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(written, ",").alias("spans"),
        *[count(kind) for kind in KINDS[len(BASE_KINDS):]],
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )

