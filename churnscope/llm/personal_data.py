"""Finding personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
``://`` and words that announce an identifier. Small parsers then read outward
from each anchor to the borders of the item it belongs to and check it. Text
without anchors is never looked at again.

Kinds: ``email``, ``ip``, ``card`` and ``phone``, and two that need a cue:
``login``, the user part of an address such as ``ftp://name:word@host``, and
``account``, an identifier of at least six characters, most of them digits,
after a cue such as ``account`` or ``IBAN``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import pieces_of_batches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
# Words that announce an identifier, in lower case.
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn", "customer id", "user id")
DIGITS = frozenset("0123456789")
LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
LOCAL = LETTERS | DIGITS | frozenset("._%+-")
LABEL = LETTERS | DIGITS | frozenset("-")
PHONE = DIGITS | frozenset(" ().-")
LOGIN = re.compile(r"[^\s/@]+:[^\s/@]*@[A-Za-z0-9]")
ACCOUNT = re.compile(r"(?: ?(?:number|no|nr)\b\.?)?[ :#=]{1,3}([A-Z0-9][A-Z0-9-]{4,32}[A-Z0-9])(?![A-Za-z0-9])")

Span = tuple[int, int, str]


@cache
def anchors():
    """The automaton of all anchors; each worker builds it once."""
    from ahocorasick import Automaton
    automaton = Automaton()
    for word in ("@", "+", "://", *DIGITS, *CUES, *[cue.upper() for cue in CUES], *[cue.capitalize() for cue in CUES]):
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def run_end(text: str, start: int, allowed: frozenset[str]) -> int:
    """The end of the run of allowed characters from ``start`` on."""
    while start < len(text) and text[start] in allowed:
        start += 1
    return start


def email_at(text: str, at: int, free: int) -> Span | None:
    """The address around an at-sign; ``free`` is where the one before it ended."""
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    end = first = run_end(text, at + 1, LABEL)
    while end < len(text) and text[end] == "." and (longer := run_end(text, end + 1, LABEL)) > end + 1:
        end = longer
    return (start, end, "email") if start < at and first > at + 1 and end > first else None


def numbers_from(text: str, start: int) -> tuple[list[Span], int]:
    """IP addresses among the digits and single full stops from ``start`` on, and where these end."""
    parts, end = [], start
    while True:
        stop = run_end(text, end, DIGITS)
        parts.append((end, stop))
        if stop + 1 >= len(text) or text[stop] != "." or text[stop + 1] not in DIGITS:
            break
        end = stop + 1
    found = []
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        if all(len(number := text[a:b].lstrip("0")) <= 3 and int(number or 0) <= 255 for a, b in four):
            found.append((four[0][0], four[3][1], "ip"))
    return found, stop


def card_from(text: str, start: int) -> tuple[list[Span], int]:
    """The card number among the digits, single spaces and hyphens from ``start`` on, and where these end."""
    end, digits = start, []
    while True:
        digits.append(text[end])
        end += 1
        if end < len(text) and text[end] in DIGITS:
            continue
        if end + 1 < len(text) and text[end] in " -" and text[end + 1] in DIGITS:
            end += 1
            continue
        break
    return ([(start, end, "card")] if 14 <= len(digits) <= 19 and passes_luhn(digits) else []), end


def passes_luhn(digits: list[str]) -> bool:
    """Whether the check digit fits: every second digit from the right counts twice, as the sum of its digits."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def phone_at(text: str, plus: int) -> Span | None:
    """The phone number after a plus sign."""
    if plus + 1 >= len(text) or text[plus + 1] not in DIGITS:
        return None
    end = run_end(text, plus + 2, PHONE)
    while end > plus + 2 and text[end - 1] not in DIGITS:
        end -= 1
    digits = sum(c in DIGITS for c in text[plus:end])
    return (plus, end, "phone") if end >= plus + 4 and 10 <= digits <= 15 else None


def personal_spans(text: str) -> list[Span]:
    """All items of a text as (start, end, kind), ordered by start and kind. Kinds may overlap each other."""
    found: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    for last, anchor in anchors().iter(text):
        start = last + 1 - len(anchor)
        if anchor == "@":
            spans = [email_at(text, start, free["email"])]
        elif anchor == "+":
            spans = [phone_at(text, start)] if start >= free["phone"] else []
        elif anchor == "://":
            match = LOGIN.match(text, last + 1)
            spans = [(last + 1, match.end() - 2, "login")] if match else []
        elif anchor in DIGITS:
            spans = []
            if start >= free["ip"]:
                spans, free["ip"] = numbers_from(text, start)
            if start >= free["card"]:
                cards, free["card"] = card_from(text, start)
                spans = spans + cards
        else:
            match = ACCOUNT.match(text, last + 1)
            digits = sum(c in DIGITS for c in match[1]) if match else 0
            spans = [(*match.span(1), "account")] if match and 2 * digits > len(match[1]) and match.start(1) >= free["account"] else []
        for span in spans:
            if span:
                found.append(span)
                free[span[2]] = max(free[span[2]], span[1])
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def as_text(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, a count for each base kind, base_sha256 and spans.

    Spans are code points with the end excluded. base_sha256 is the digest of
    the base kinds' spans alone. A null text has none; repeated rows are read
    each. Every text is read by itself, whatever its length.
    """
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    names = ["doc_id", *counts, "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                spans = personal_spans(text or "")
                base = [span for span in spans if span[2] in BASE_KINDS]
                kinds = [span[2] for span in base]
                rows.append((doc_id, *[kinds.count(kind) for kind in BASE_KINDS],
                             hashlib.sha256(as_text(base).encode()).hexdigest(), as_text(spans)))
            types = [pa.int64()] * (1 + len(counts)) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = ", ".join(f"{name} {'long' if i <= len(counts) else 'string'}" for i, name in enumerate(names))
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every text of the documents table."""
    return find_personal_data(read_documents(spark, folder))
