"""Toxicity of documents by a factorization machine over hashed terms.

A document's terms are its words and the beginnings of its words, so that a
stem is known whatever its ending. Terms are hashed into buckets. The model adds up a
weight for each bucket present, and for each pair of buckets the product of
their two factor vectors. Pairs carry what single terms can't: an insult next
to the name of a group says more than either alone.

Only buckets whose share of toxic documents differs from that of the others by more
than chance take part, at most ``BUCKETS`` of them. They are found by counting
over the labelled documents, which also bounds the size of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import pieces_of_batches
from churnscope.plans.tables import stage_to_folder

# Labelled documents that the model is fitted on at most, chosen by the hash of their id.
TRAINING_ROWS = 20_000
# Terms are hashed to so many bits; so many of the hashed terms take part in the model.
HASH_BITS, BUCKETS = 22, 1024
# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FACTORS = 8
# Bytes of the word beginnings that count as terms besides whole words of up to seven bytes.
BEGINNINGS = (4, 5, 6, 7, 8)
# Standard errors by which a bucket's share must differ between the labels.
TELLING = 4.0
# Documents with at least this score are taken for toxic.
THRESHOLD = 0.7
# Words hashed at once, which bounds a worker's memory.
WORDS_AT_ONCE = 1 << 20

# Letters in lower case and bytes of other characters stay; the rest, digits and marks, part words.
LETTERS = bytes(byte if 97 <= byte <= 122 or byte >= 128 else byte + 32 if 65 <= byte <= 90 else 32 for byte in range(256))


def hashed_terms(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of texts, repeats included: pairs of arrays, text numbers and hashed terms.

    A term has eight bytes at most, so it is hashed as one number.
    """
    data = b"".join([(text or b"").translate(LETTERS) + b" " for text in texts])
    borders = np.cumsum([len(text or b"") + 1 for text in texts])
    letter = np.frombuffer(data, dtype=np.uint8) != 32
    starts = np.flatnonzero(letter & np.concatenate([[True], ~letter[:-1]]))
    lengths = np.flatnonzero(~letter & np.concatenate([[False], letter[:-1]])) - starts
    eight = np.ndarray(len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,))
    for first in range(0, len(starts), WORDS_AT_ONCE):
        own, length = starts[first:first + WORDS_AT_ONCE], lengths[first:first + WORDS_AT_ONCE]
        text, value = np.searchsorted(borders, own, side="right"), eight[own]
        for size in (*BEGINNINGS, None):
            # A whole word counts with the space after it.
            held = length < 8 if size is None else length >= size
            unused = (7 - length[held] if size is None else np.full(held.sum(), 8 - size)).astype(np.uint64) * np.uint64(8)
            yield text[held], (value[held] << unused) * MULTIPLIER >> np.uint64(64 - HASH_BITS)


class Model(NamedTuple):
    """Hashed terms with their numbers, a constant, and a weight and a factor vector for each."""

    numbers: dict[int, int]
    constant: float
    weights: np.ndarray
    factors: np.ndarray


def margins(x: np.ndarray, constant: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Log-odds of rows of zeros and ones: single weights, and the product of factors for each pair present."""
    return constant + x @ weights + 0.5 * (np.square(x @ factors).sum(axis=1) - x @ np.square(factors).sum(axis=1))


def fit_machine(x: np.ndarray, labels: np.ndarray, factors: int = FACTORS, steps: int = 300, rate: float = 0.05,
                penalty: float = 1e-5) -> tuple[float, np.ndarray, np.ndarray]:
    """Constant, weights and factors of least penalised log loss, by Adam steps over all rows."""
    count, width = x.shape
    draw = np.random.default_rng(7)
    values = np.concatenate([np.zeros(1 + width), draw.normal(0, 0.05, width * factors)]).astype(np.float32)
    share = (labels.sum() + 0.5) / (count + 1)
    values[0] = np.log(share / (1 - share))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        constant, weights, v = values[0], values[1:1 + width], values[1 + width:].reshape(width, factors)
        sums = x @ v
        odds = constant + x @ weights + 0.5 * (np.square(sums).sum(axis=1) - x @ np.square(v).sum(axis=1))
        error = ((1 / (1 + np.exp(-np.clip(odds, -30, 30)))) - labels).astype(np.float32) / count
        slope_v = x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * v
        slope = np.concatenate([[error.sum()], x.T @ error, slope_v.ravel()]).astype(np.float32)
        slope[1:] += penalty * values[1:]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope * slope
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return float(values[0]), values[1:1 + width], values[1 + width:].reshape(width, factors)


def telling_buckets(spark: SparkSession, labelled: DataFrame, most: int = BUCKETS) -> dict[int, int]:
    """The hashed terms whose share differs most between toxic and other documents, numbered."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            seen, toxic = np.zeros((2, 1 << HASH_BITS), dtype=np.int64), batch.column("toxic").to_numpy()
            found = [np.unique(text << HASH_BITS | term.astype(np.int64))
                     for text, term in hashed_terms(batch.column("text").cast(pa.binary()).to_pylist())]
            found = np.unique(np.concatenate([np.empty(0, np.int64), *found]))
            np.add.at(seen, (toxic[found >> HASH_BITS], found & (1 << HASH_BITS) - 1), 1)
            found = np.flatnonzero(seen.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[0, found]), pa.array(seen[1, found])], ["bucket", "clean", "toxic"])

    counts = (labelled.mapInArrow(count, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    totals = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    toxic, clean = totals.toxic or 0, totals.n - (totals.toxic or 0)
    if not toxic or not clean:
        return {}
    share = (F.col("clean") + F.col("toxic") + 1) / (totals.n + 2)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    apart = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / error
    chosen = counts.select("bucket", apart.alias("apart")).where(F.col("apart") >= TELLING).orderBy(F.desc("apart"), "bucket").limit(most)
    return {row.bucket: number for number, row in enumerate(chosen.collect())}


def present(texts: list[bytes | None], numbers: dict[int, int]) -> np.ndarray:
    """One row per text with a one for each numbered term it holds."""
    x = np.zeros((len(texts), len(numbers)), dtype=np.float32)
    number = np.full(1 << HASH_BITS, -1)
    number[list(numbers)] = list(numbers.values())
    for text, term in hashed_terms(texts):
        own = number[term]
        x[text[own >= 0], own[own >= 0]] = 1
    return x


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """The model of ``labels`` (doc_id, toxic) from at most ``training_rows`` labelled documents.

    A null label counts as not toxic. Labels without a document are left out,
    and of several labels of one document the highest counts. Without both
    kinds of document every text gets the same score.
    """
    chosen = (labels.groupBy("doc_id").agg(F.max(F.coalesce("toxic", F.lit(0))).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    labelled = stage_to_folder(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-training")
    numbers = telling_buckets(spark, labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            x = np.packbits(present(batch.column("text").cast(pa.binary()).to_pylist(), numbers) > 0, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary()), batch.column("toxic")], ["x", "toxic"])

    rows = labelled.mapInArrow(measure, "x binary, toxic int").toPandas().sort_values(["x", "toxic"]) if numbers else None
    if rows is None:
        share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        share = min(max(share, 0.01), 0.99)
        return Model({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    bits = np.frombuffer(b"".join(rows["x"]), dtype=np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1, count=len(numbers)).astype(np.float32)
    return Model(numbers, *fit_machine(x, rows["toxic"].to_numpy().astype(np.float32)))


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with ``toxicity``, the probability that a text is toxic.

    Only the text is looked at, and all of it. A null text is judged as an
    empty one. Equal texts get equal scores. A column of that name is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "toxicity"]
    schema = docs.select(*columns, F.lit(0.0).alias("toxicity")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            x = present(batch.column("text").cast(pa.binary()).to_pylist(), model.numbers)
            odds = np.clip(margins(x, model.constant, model.weights, model.factors).astype(float), -30, 30)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], schema.names)

    return docs.select(*columns).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of all ids is held out from learning, to measure it on."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out)
    return with_toxicity(docs, fit(spark, docs, labels)).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
