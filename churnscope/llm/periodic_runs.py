"""Finding stretches of a text that repeat one unit of words over and over.

A *run* is a stretch of words with a smallest period q that holds the unit of q
words several times and cannot grow on either side without breaking the period.
Generated or scraped text that got stuck shows up as runs.

Texts are cut into blocks of 1, 2, 4, ... words. A run with a period between
one and two block lengths holds a whole block whose words come back one period
later. How far a block's words differ from those at each later place is a sum of squared
differences, which one convolution gives for all places at once. Convolutions
are taken modulo a prime by a number-theoretic transform, so they are exact. A
place whose sum is zero gives a distance, and the run is then extended from the
block in both directions by comparing words.

Work grows with the length of a text times the square of its logarithm at
most. A block that holds a word not seen again within the window cannot come
back there, and one whose window lies in a run found before comes back only at
multiples of that run's period. Neither is transformed, which leaves few blocks
of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.tokens import pieces_of_batches

# A run has at least this many words and holds its unit at least this often.
MIN_WORDS, MIN_REPEATS = 6, 4
# A prime with roots of unity of every order up to 2^23, and one of its generators.
PRIME, GENERATOR = 998244353, 3
# Numbers transformed at once, which bounds a worker's memory.
TRANSFORMED = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, PRIME - 2, PRIME)
    powers = np.ones(half, dtype=np.uint64)
    known = 1
    while known < half:
        powers[known:2 * known] = powers[:known] * np.uint64(pow(root, known, PRIME)) % np.uint64(PRIME)
        known *= 2
    return powers


def _reduced(sums: np.ndarray) -> np.ndarray:
    """Numbers below twice the prime, modulo the prime."""
    return np.minimum(sums, sums - np.uint64(PRIME))


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row; its values come in bit-reversed order."""
    size = rows.shape[1]
    half = size // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([_reduced(low + high), (low + np.uint64(PRIME) - high) * _roots(half, False) % np.uint64(PRIME)], axis=2)
        half //= 2
    return rows.reshape(-1, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    size = rows.shape[1]
    half = 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % np.uint64(PRIME)
        rows = np.stack([_reduced(low + high), _reduced(low + np.uint64(PRIME) - high)], axis=2)
        half *= 2
    return rows.reshape(-1, size) * np.uint64(pow(size, PRIME - 2, PRIME)) % np.uint64(PRIME)


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each block of n numbers and its window of 2n, the sum of squared differences at shifts 0 to n - 1, modulo the prime."""
    count, n = blocks.shape
    blocks, windows = blocks % PRIME, windows % PRIME
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:, 0] = blocks[:, 0]
    reversed_blocks[:, n + 1:] = blocks[:, :0:-1]
    products = transform_back(transform(reversed_blocks) * transform(windows) % np.uint64(PRIME))[:, :n]
    squares = np.zeros((count, 2 * n + 1), dtype=np.uint64)
    # Each square is below 2^30, so 2^33 of them add up without overflow.
    np.cumsum(windows * windows % np.uint64(PRIME), axis=1, out=squares[:, 1:])
    own = (blocks * blocks % np.uint64(PRIME)).sum(axis=1, keepdims=True)
    return (own + squares[:, n:2 * n] - squares[:, :n] + np.uint64(2) * (np.uint64(PRIME) - products)) % np.uint64(PRIME)


def equal_ahead(ids: np.ndarray, one: int, other: int, step: int) -> int:
    """How many numbers from two places on are equal, going by ``step`` (1 or -1)."""
    found, size = 0, 16
    limit = len(ids) - other if step > 0 else one + 1
    while found < limit:
        size = min(2 * size, limit - found)
        if step > 0:
            differs = ids[one + found:one + found + size] != ids[other + found:other + found + size]
        else:
            differs = (ids[one - found - size + 1:one - found + 1] != ids[other - found - size + 1:other - found + 1])[::-1]
        first = int(differs.argmax())
        if differs[first]:
            return found + first
        found += size
    return limit


def distance_to_next(ids: np.ndarray) -> np.ndarray:
    """For each number, how far away its next occurrence is; the array's length where there is none."""
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    out = np.full(len(ids), len(ids))
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


def recurring_blocks(ids: np.ndarray, size: int, places: np.ndarray) -> Iterator[tuple[int, int]]:
    """The blocks of ``size`` words among ``places`` that come back ``size`` to ``2 * size - 1`` words later, with each distance."""
    at_once = max(1, TRANSFORMED // (2 * size))
    for first in range(0, len(places), at_once):
        own = places[first:first + at_once, None]
        zero = squared_differences(ids[own + np.arange(size)], ids[own + size + np.arange(2 * size)]) == 0
        blocks, shifts = np.nonzero(zero)
        yield from zip(own[blocks, 0].tolist(), (shifts + size).tolist())


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs of a row of non-negative integers, as rows (start, length, period) in order of start, then period.

    ``min_repeats`` is 3 at least: a shorter run may hold no whole block.
    """
    count = len(ids)
    found: dict[tuple[int, int], int] = {}
    if count < max(min_words, min_repeats):
        return np.empty((0, 3), dtype=np.int64)
    # The run that holds each word; -1, the last of the ends below, for none.
    owner, runs = np.full(count, -1), []
    farthest = distance_to_next(ids)
    # Words that no text holds follow the last one, so that every block has a whole window.
    top = int(ids.max()) + 1
    size = 1
    while min_repeats * size <= count:
        padded = np.concatenate([ids, np.full(3 * size, top)]).astype(np.uint64)
        reached: dict[int, int] = {}
        places = np.flatnonzero(farthest < 2 * size) * size
        ends = np.array([end for end, _ in runs] + [0])
        for place, period in recurring_blocks(padded, size, places[ends[owner[places]] < places + 3 * size]):
            held = owner[place]
            if held >= 0 and runs[held][0] >= place + size + period and period % runs[held][1] == 0:
                continue
            if reached.get(period, 0) >= place + size + period:
                continue
            ahead = equal_ahead(ids, place, place + period, 1) if place + period < count else 0
            end = place + ahead + period
            reached[period] = end
            start = place - (equal_ahead(ids, place - 1, place - 1 + period, -1) if place else 0)
            # A sum that is a multiple of the prime by chance has unequal words; so has a short run.
            if ahead >= size and end - start >= max(min_words, min_repeats * period):
                found[start, end] = min(period, found.get((start, end), period))
                owner[start:end] = len(runs)
                runs.append((end, period))
        size *= 2
        # A block of twice the size is as far from coming back as the farther of its halves.
        whole = len(farthest) // 2 * 2
        farthest = farthest[:whole].reshape(-1, 2).max(axis=1)
    rows = sorted((start, period, end - start) for (start, end), period in found.items())
    return np.array([(start, length, period) for start, period, length in rows], dtype=np.int64).reshape(-1, 3)


def runs_of_texts(texts: list[bytes | None], min_words: int, min_repeats: int) -> Iterator[tuple[list[dict], bytes]]:
    """For each text its runs, and its words with every run cut down to one unit, joined by spaces."""
    words = [(text or b"").split() for text in texts]
    # One number per distinct word, and one of its own after each text, so that no run goes on into the next.
    borders = np.cumsum([0] + [len(own) + 1 for own in words])
    coded = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode()
    ids = np.empty(borders[-1], dtype=np.int64)
    last = np.zeros(len(ids), dtype=bool)
    last[borders[1:] - 1] = True
    ids[last] = len(coded.dictionary) + np.arange(len(words))
    ids[~last] = coded.indices.to_numpy()
    runs = find_runs(ids, min_words, min_repeats)
    kept = np.ones(len(ids), dtype=bool)
    for start, length, period in runs.tolist():
        kept[start + period:start + length] = False
    places = np.searchsorted(runs[:, 0], borders)
    for text, own in enumerate(words):
        mine = runs[places[text]:places[text + 1]]
        if len(mine):
            own = [own[i] for i in np.flatnonzero(kept[borders[text]:borders[text + 1] - 1]).tolist()]
        yield ([{"start": start - int(borders[text]), "length": length, "period": period} for start, length, period in mine.tolist()],
               b" ".join(own))


def with_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The documents with ``runs`` and ``collapsed``.

    ``runs`` lists every run in order of start, then period: start (number of
    its first word, from 0), length in words and period. ``collapsed`` is the
    text with each run cut down to its first unit, its words joined by one
    space. Words are separated by ASCII white space and compared exactly.

    A null or empty text has no runs and an empty ``collapsed``. Rows are
    judged one by one, so repeated rows come out alike and an empty table stays
    empty. Columns of the documents that have one of the two names are replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    schema = docs.select(*columns, F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            runs, collapsed = zip(*runs_of_texts(texts, min_words, min_repeats))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             schema.names)

    return docs.select(*columns).mapInArrow(find, schema)


def strongest(runs: Column) -> Column:
    """The run that holds its unit most often; of equal ones the first, then the one with the shorter period."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        rank = F.when(more != 0, F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"]))
        return rank.cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document with its runs: their number, the strongest one, and checksums of all runs and of the collapsed text."""
    top = found.withColumn("top", strongest(F.col("runs")))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"),
                                                                  run["period"].cast("string")), F.lit("\n")))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"top.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
