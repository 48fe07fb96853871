"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Mail addresses, IP addresses, payment cards and phone numbers stand by their form
(and, for cards, the Luhn sum). Bank accounts (IBAN, mod 97), and national and tax
numbers need a score: a valid checksum or form gives a start, words nearby that name
such a number raise it. Spans of one kind never overlap; offsets are in characters.

A null text counts as empty and has no spans. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ferry.llm.batches import portions, strings

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "national_id")
KINDS = BASE_KINDS + EXTRA_KINDS

LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The form of an IBAN also fits capitals and digits in the words after it.
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
WORD = re.compile(r"[A-Z0-9]+")
# Characters of an IBAN by country, without spaces.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Words that name the number beside them, in English, German, French and Spanish.
CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|tax id|national id|sozialversicherung|sécurité sociale|seguridad social)\b", re.I),
}
START_SCORE = {"iban": 0.7, "national_id": 0.4}
CONTEXT_SCORE = 0.3
CONTEXT_CHARACTERS = 60
LEAST_SCORE = 0.6
# A doubled digit counts with the sum of its own digits.
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the digits pass the Luhn sum that payment cards carry."""
    values = [ord(c) - 48 for c in reversed(number)]
    return (sum(values[::2]) + sum(DOUBLED[v] for v in values[1::2])) % 10 == 0


def mod97(number: str) -> bool:
    """Whether an account number passes the mod-97 check of IBANs."""
    compact = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, from each ``@`` outwards: long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def proposals(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Spans of one base kind, left to right."""
    if kind == "email":
        yield from emails(text)
        return
    pattern = {"ip": IP, "card": CARD, "phone": PHONE}[kind]
    for match in pattern.finditer(text):
        found = match[0]
        if kind == "ip":
            parts = [part.lstrip("0") or "0" for part in found.split(".")]
            valid = all(len(part) <= 3 and int(part) <= 255 for part in parts)
        elif kind == "card":
            valid = len(found) >= 14 and 14 <= len(number := digits(found)) <= 19 and luhn(number)
        else:
            valid = 10 <= len(digits(found)) <= 15
        if valid:
            yield match.span()


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts: each as long as its country has them, or elsewhere up to the last word end that passes the check."""
    match = IBAN.search(text)
    while match:
        start, free = match.start(), match.start() + 4
        ends = [word.end() for word in WORD.finditer(text, start, match.end())]
        length = IBAN_LENGTHS.get(text[start:start + 2])
        for end in reversed(ends):
            size = end - start - text.count(" ", start, end)
            if (size == length if length else size >= 15) and mod97(text[start:end]):
                yield start, end
                free = end
                break
        match = IBAN.search(text, free)


def score(kind: str, text: str, start: int, end: int) -> float:
    """How likely a proposed number is what its form says, from 0 to 1."""
    near = text[max(0, start - CONTEXT_CHARACTERS):start] + " " + text[end:end + CONTEXT_CHARACTERS]
    return START_SCORE[kind] + (CONTEXT_SCORE if CONTEXT[kind].search(near) else 0)


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all spans by start, then kind as listed in ``KINDS``."""
    spans = [(start, KINDS.index(kind), end) for kind in BASE_KINDS for start, end in proposals(kind, text)]
    for kind, found in (("iban", accounts(text)), ("national_id", (m.span() for m in NATIONAL_ID.finditer(text)))):
        spans += [(start, KINDS.index(kind), end) for start, end in found if score(kind, text, start, end) >= LEAST_SCORE]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(spans)]


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with a mark such as ``<email>`` in place of each span; overlapping ones share the first's mark."""
    parts, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            parts += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join(parts) + text[free:]


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans``: an array of ``start``, ``end`` and ``kind``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in portions(batches):
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t)] for t in strings(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(
        found, "doc_id BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with a mark in place of each span; a null text stays null."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            at = batch.schema.get_field_index("text")
            texts = [t and redacted(t, find_spans(t)) for t in batch["text"].to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(marked, docs.schema)
