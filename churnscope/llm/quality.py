"""Quality classification of documents with posteriors of their site and section.

A logistic model learned from labelled documents gives each document's own
evidence. Documents of one host, and of one path on it, tend to be alike, so
the mean evidence of a path is shrunk toward that of its host, and the host's
toward the mean of all documents: the fewer documents a group has, the more it
takes from the level above. A document's score joins its own evidence with how
much its path's posterior departs from the global prior.

Two labels are learned: ``quality`` (1 for well-formed text) and ``toxic``. The
model sees the shape of a text and which telling terms it holds: words and word
beginnings that are far more common in documents of one label. A document is
kept when it is probably of good quality and probably not toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import pieces_of_batches
from churnscope.llm.words import Words
from churnscope.plans.tables import stage_to_folder

# Labelled documents that the model is fitted on at most, chosen by the hash of their id.
TRAINING_ROWS = 20_000
# Documents that a group's parent counts for, and the most its posterior can move a score, in log-odds.
PARENT_WEIGHT, SITE_WEIGHT = 20.0, 0.25

# Kinds of byte: other, white space, lower case, upper case, digit, full stop or comma, other mark, part of a longer character.
KIND = np.zeros(256, dtype=np.int64)
KIND[33:127] = 6
KIND[[9, 10, 11, 12, 13, 32]] = 1
KIND[97:123], KIND[65:91], KIND[48:58] = 2, 3, 4
KIND[[44, 46]] = 5
KIND[128:] = 7
KINDS = 8
SHAPES = KINDS * KINDS + 6
# Terms kept for each label, and the bytes of the word beginnings that count as terms besides whole words.
TERMS, BEGINNINGS = 128, (5, 6, 7, 8)
LABELS = ("bad", "toxic")


def terms_of(word: bytes) -> list[bytes]:
    """A word as terms: itself, marked by a closing space, and its beginnings."""
    return [word + b" ", *[word[:n] for n in BEGINNINGS if len(word) >= n]]


def text_features(texts: pa.Array, terms: dict[bytes, int]) -> np.ndarray:
    """One row per text: shares of neighbouring byte kinds, repetition, lengths, and which terms it holds."""
    texts = texts.fill_null("")
    words = Words(texts)
    coded = words.as_array().dictionary_encode()
    codes = coded.indices.to_numpy()
    bounds, lengths = words.first_word, words.ends - words.starts
    out = np.zeros((len(texts), SHAPES + len(terms)))
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        kinds = KIND[np.frombuffer(text, dtype=np.uint8)]
        if len(kinds) > 1:
            pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
            out[i, :KINDS * KINDS] = np.sqrt(pairs / (len(kinds) - 1))
        own = codes[bounds[i]:bounds[i + 1]]
        if len(own):
            size = lengths[bounds[i]:bounds[i + 1]]
            counts = np.bincount(np.unique(own, return_inverse=True)[1])
            out[i, KINDS * KINDS:SHAPES] = (np.log1p(len(own)) / 10, len(counts) / len(own), counts.max() / len(own),
                                      np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0, size.mean() / 10, size.std() / 10)
    found = [[terms[t] for t in terms_of(word) if t in terms] for word in coded.dictionary.to_pylist()]
    places = np.flatnonzero(np.array([bool(f) for f in found], dtype=bool)[codes])
    for text, code in zip((np.searchsorted(bounds, places, side="right") - 1).tolist(), codes[places].tolist()):
        out[text, [SHAPES + t for t in found[code]]] = 1
    return out


class Model(NamedTuple):
    """The numbered terms, and the weights of all features and a constant for each label."""

    terms: dict[bytes, int]
    weights: np.ndarray


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Weights (the last one constant) of a penalised logistic regression, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty * max(len(x), 1))
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def telling_terms(spark: SparkSession, labelled: DataFrame, terms: int = TERMS) -> dict[bytes, int]:
    """The ``terms`` terms per label that are most over-represented in it, numbered.

    Terms are ranked by how many standard errors their share of the label's
    documents lies above their share of the others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            words, seen = Words(batch.column("text")), {}
            array = words.as_array().to_pylist()
            marks = [(1, *row) for row in zip(*[batch.column(label).to_pylist() for label in LABELS])]
            for i, mark in enumerate(marks):
                for term in {t for word in set(array[words.first_word[i]:words.first_word[i + 1]]) for t in terms_of(word)}:
                    old = seen.get(term)
                    seen[term] = mark if old is None else tuple(map(sum, zip(old, mark)))
            columns = list(zip(*seen.values())) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), *[pa.array(c, pa.float64()) for c in columns]],
                                             ["term", "n", *LABELS])

    counts = (labelled.mapInArrow(count, "term binary, n double, bad double, toxic double")
              .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n", *LABELS)]).where("n >= 3"))
    counts = stage_to_folder(spark, counts, "term-counts")
    totals = labelled.agg(F.count("*").alias("n"), *[F.sum(label).alias(label) for label in LABELS]).first()
    chosen = []
    for label in LABELS:
        inside, outside = totals[label] or 0, totals["n"] - (totals[label] or 0)
        if inside and outside:
            above = F.col(label) / inside - (F.col("n") - F.col(label)) / outside
            error = F.sqrt((F.col("n") + 1) / totals["n"] * (1 / inside + 1 / outside))
            chosen += [bytes(r.term) for r in counts.orderBy((above / error).desc(), "term").limit(terms).collect()]
    return {term: number for number, term in enumerate(dict.fromkeys(chosen))}


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """The model of both labels from at most ``training_rows`` labelled documents.

    Labels without a document, and documents without a label, are left out; a
    null label counts as good quality and not toxic.
    """
    chosen = (labels.select("doc_id", (1 - F.coalesce("quality", F.lit(1))).cast("double").alias("bad"),
                            F.coalesce("toxic", F.lit(0)).cast("double").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    labelled = stage_to_folder(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                               .select("text", *LABELS), "labelled")
    terms = telling_terms(spark, labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            rows = pa.array([row.tobytes() for row in text_features(batch.column("text"), terms).astype("<f4")], pa.binary())
            yield pa.RecordBatch.from_arrays([rows, *[batch.column(label) for label in LABELS]], ["x", *LABELS])

    rows = labelled.mapInArrow(measure, "x binary, bad double, toxic double").toPandas()
    if rows.empty:
        return Model(terms, np.zeros((SHAPES + 1, len(LABELS))))
    x = np.stack([np.frombuffer(row, dtype="<f4") for row in rows["x"]]).astype(float)
    return Model(terms, np.column_stack([fit_logistic(x, rows[label].to_numpy()) for label in LABELS]))


def with_evidence(docs: DataFrame, model: Model, columns: list[str]) -> DataFrame:
    """The named columns with each document's log-odds of bad quality and of toxicity."""
    schema = docs.select(*columns, F.lit(0.0).alias("bad_evidence"), F.lit(0.0).alias("toxic_evidence")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches, "_text"):
            odds = np.clip(text_features(batch.column("_text"), model.terms) @ model.weights[:-1] + model.weights[-1], -30, 30)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(odds[:, 0]), pa.array(odds[:, 1])],
                                             schema.names)

    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(score, schema)


def with_site_posteriors(scored: DataFrame, levels: list[str], evidence: str, parent_weight: float = PARENT_WEIGHT) -> DataFrame:
    """Add ``<evidence>_site``: how far the posterior of a document's innermost group departs from the global prior.

    ``levels`` names the columns of the hierarchy from the outside in. Means
    are taken of probabilities and compared as log-odds. Each level is one
    aggregation; a group of any size is summed before it is shuffled.
    """
    def log_odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    p = 1 / (1 + F.exp(-F.col(evidence)))
    sums = scored.groupBy(*levels).agg(F.sum(p).alias("_sum"), F.count("*").alias("_n"))
    prior = sums.agg(((F.sum("_sum") + 0.5) / (F.sum("_n") + 1)).alias("_prior"))
    posterior = sums.crossJoin(F.broadcast(prior)).withColumn("_posterior", F.col("_prior"))
    for depth in range(1, len(levels) + 1):
        outer = levels[:depth]
        level = sums.groupBy(*outer).agg(F.sum("_sum").alias("_level_sum"), F.sum("_n").alias("_level_n"))
        level = level.select(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(outer)], "_level_sum", "_level_n")
        same = F.lit(True)
        for i, c in enumerate(outer):
            same = same & F.col(c).eqNullSafe(F.col(f"_l{i}"))
        posterior = posterior.join(level, same).withColumn(
            "_posterior", (F.col("_level_sum") + parent_weight * F.col("_posterior")) / (F.col("_level_n") + parent_weight)
        ).drop("_level_sum", "_level_n", *[f"_l{i}" for i in range(depth)])
    inner = posterior.select(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(levels)],
                             (log_odds(F.col("_posterior")) - log_odds(F.col("_prior"))).alias(f"{evidence}_site"))
    same = F.lit(True)
    for i, c in enumerate(levels):
        same = same & F.col(c).eqNullSafe(F.col(f"_l{i}"))
    return scored.join(inner, same).drop(*[f"_l{i}" for i in range(len(levels))])


def classify(spark: SparkSession, docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"),
             key: tuple[str, ...] = ("doc_id",), site_weight: float = SITE_WEIGHT) -> DataFrame:
    """One row per document: the key, its levels, good and toxic (probabilities) and kept.

    ``levels`` are the columns that name a document's host and the path or
    section on it. Nulls in them form groups of their own. A null text is
    judged as an empty one. Without labels both probabilities are one half
    and every document is kept. An empty table gives an empty result.
    """
    columns = list(dict.fromkeys([*key, *levels]))
    scored = stage_to_folder(spark, with_evidence(docs, fit(spark, docs, labels), columns), "evidence")
    for evidence in ("bad_evidence", "toxic_evidence"):
        scored = with_site_posteriors(scored, list(levels), evidence)

    def probability(evidence: str) -> Column:
        return 1 / (1 + F.exp(-(F.col(evidence) + site_weight * F.col(f"{evidence}_site"))))

    good, toxic = 1 - probability("bad_evidence"), probability("toxic_evidence")
    return scored.select(*columns, good.alias("good"), toxic.alias("toxic"), ((good >= 0.5) & (toxic <= 0.5)).alias("kept"))


def kept_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with the columns they came with."""
    keyed = stage_to_folder(spark, docs.withColumn("_key", F.monotonically_increasing_id()), "classified-documents")
    kept = classify(spark, keyed, labels, key=("_key",)).where("kept").select("_key")
    return keyed.join(kept, "_key", "left_semi").drop("_key")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, learned from the folder's labels."""
    return classify(spark, read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
