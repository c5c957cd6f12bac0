"""Fingerprints of documents by locally consistent parsing.

A text is read as a row of symbols, at first its code points. Deterministic
coin tossing gives each symbol a small number that depends only on the symbol
and its neighbours; local peaks of these numbers begin phrases of two to about
eight symbols. A phrase's name is a hash of its symbols, and the names are the
next level's row. Equal parts of two texts are therefore cut alike, but for a
few symbols at their ends, wherever they stand.

A fingerprint keeps, of the names of the upper levels, the smallest in each of
``SLOTS`` classes. The share of equal slots estimates how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import pieces_of_batches

SLOTS = 64
# The levels whose names enter the fingerprint: phrases of about 10 to 30 characters.
FIRST_LEVEL, LAST_LEVEL = 2, 3
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Documents between two borders of the id order, about as many as one task reads.
RANGE_ROWS = 20_000


def mix(values: np.ndarray) -> np.ndarray:
    """A scrambled 64-bit number for each value."""
    values = (values ^ (values >> np.uint64(32))) * MIX_A
    values = (values ^ (values >> np.uint64(29))) * MIX_B
    return values ^ (values >> np.uint64(32))


def toss(symbols: np.ndarray) -> np.ndarray:
    """One round of coin tossing: twice the lowest bit that differs from the symbol before, plus that bit.

    Neighbours that differ get numbers that differ, below 128 in the first
    round and below 14 in the second.
    """
    differing = symbols[1:] ^ symbols[:-1]
    lowest = np.bitwise_count((differing & (~differing + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    bit = (symbols[1:] >> np.minimum(lowest, np.uint64(63))) & np.uint64(1)
    return np.concatenate([symbols[:1] & np.uint64(1), 2 * lowest + bit])


def phrase_starts(symbols: np.ndarray) -> np.ndarray:
    """Where phrases begin: at local peaks of the twice-tossed symbols, and at the start.

    Runs of one symbol are cut where they begin and end only.
    """
    coins = toss(toss(symbols))
    fresh = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    rises = np.concatenate([[True], coins[1:] > coins[:-1]]) & fresh
    falls = np.concatenate([coins[:-1] >= coins[1:], [True]])
    starts = rises & falls
    starts[0] = True
    return np.flatnonzero(starts)


def parse(symbols: np.ndarray) -> np.ndarray:
    """The names of the phrases of a row of symbols."""
    starts = phrase_starts(symbols)
    place = np.arange(len(symbols), dtype=np.uint64) - np.repeat(starts, np.diff(np.append(starts, len(symbols)))).astype(np.uint64)
    return mix(np.add.reduceat(mix(symbols + MIX_B * (place + np.uint64(1))), starts))


def fingerprint(text: str) -> np.ndarray:
    """The smallest upper-level name of each class; a class without a name is EMPTY.

    A text too short for the upper levels is its whole row of names.
    """
    slots = np.full(SLOTS, EMPTY)
    if not text:
        return slots
    symbols = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64))
    names = []
    for level in range(1, LAST_LEVEL + 1):
        symbols = parse(symbols)
        if level >= FIRST_LEVEL:
            names.append(symbols)
    found = np.concatenate(names)
    np.minimum.at(slots, (found & np.uint64(SLOTS - 1)).astype(np.int64), found)
    return slots


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal slots among those that either text fills; 1 for two empty texts."""
    filled = (one != EMPTY) | (other != EMPTY)
    return float(np.mean(one[filled] == other[filled])) if filled.any() else 1.0


def as_hex(slots: np.ndarray) -> str:
    """The fingerprint as text: 32 bits of each slot."""
    return (slots >> np.uint64(32)).astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many of the first characters of the one that follows."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_ranges(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents dealt by range of doc_id, each range with a copy of the document that comes after its last one.

    Adds ``range`` and ``extra``, true for those copies. Borders are quantiles
    of the ids, so each range holds about as many documents; they number one
    in ``RANGE_ROWS`` documents. Documents come in descending order of id, a
    null id last, and after the last one the first.
    """
    ids = docs.select("doc_id")
    count = ids.count()
    ranges = max(1, -(-count // RANGE_ROWS))
    borders = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges).alias("b")).first()["b"]
    borders = sorted(set(borders or [])) if ranges > 1 else []
    table = F.array(*[F.lit(b).cast("long") for b in borders]) if borders else F.array().cast("array<long>")
    place = F.coalesce(F.size(F.filter(table, lambda b: b >= F.col("doc_id"))), F.lit(len(borders)))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("range", place)
    heads = placed.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy("range").collect()
    if not heads:
        return placed.withColumn("extra", F.lit(False))
    before = {heads[i].range: heads[i - 1].range for i in range(len(heads))}
    rows = spark.createDataFrame([(h.range, h.head, before[h.range]) for h in heads], "r int, head long, target int")
    copies = (placed.join(F.broadcast(rows), (F.col("range") == F.col("r")) & F.col("doc_id").eqNullSafe(F.col("head")))
              .groupBy("target").agg(F.max(F.struct("doc_id", "text")).alias("d"))
              .select("d.doc_id", "d.text", F.col("target").alias("range"), F.lit(True).alias("extra")))
    return placed.withColumn("extra", F.lit(False)).unionByName(copies)


def with_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document with the fingerprints of its text and its edited text, and their likeness.

    The edited text takes its last half from the next document in descending
    order of doc_id. Documents with equal ids follow each other by text, the
    largest first. A null text counts as empty. near_edited and near_next
    compare the text with its edited text and with the next document's.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def row(doc_id, text, slots, following, next_slots):
        other = edited(text, following)
        other_slots = fingerprint(other)
        return (doc_id, len(text), hashlib.sha256(other.encode("utf-8", "surrogatepass")).hexdigest(), as_hex(slots),
                as_hex(other_slots), likeness(slots, other_slots), likeness(slots, next_slots))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in pieces_of_batches(batches):
            rows = []
            for group, doc_id, text, extra in zip(*[batch.column(c).to_pylist() for c in ("range", "doc_id", "text", "extra")]):
                slots = fingerprint(text)
                if held and held[0] == group:
                    rows.append(row(*held[1:], text, slots))
                held = None if extra else (group, doc_id, text, slots)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    ordered = in_ranges(spark, docs).repartition("range").sortWithinPartitions(
        "range", "extra", F.col("doc_id").desc_nulls_last(), F.col("text").desc())
    kinds = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    return ordered.mapInArrow(read, ", ".join(f"{n} {kinds[t]}" for n, t in zip(names, types)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole documents table."""
    return with_fingerprints(spark, read_documents(spark, folder))
