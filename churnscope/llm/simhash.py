"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Each distinct 64-bit fingerprint is looked up once. Two fingerprints that
differ in at most ``bits`` bits agree in at least two of ``bits + 2`` blocks, so
fingerprints are grouped by each pair of blocks. In a group they are sorted by
their rank in Gray order, which puts similar ones side by side. Runs of them
form the nodes of a tree that hold the bits their members share; a lookup adds
up differences in the shared bits and leaves a node, with all below it, once
the sum exceeds ``bits``.

A group too large for one task is not searched there. Its fingerprints are
written once for each fingerprint within half the distance; two that are close
enough meet at one in the middle, where at most 65 can meet for two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import smallest_reachable
from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import pieces_of_batches
from churnscope.llm.words import Words
from churnscope.plans.tables import stage_to_folder

SHINGLE_WORDS, MAX_BITS = 3, 2
# Distinct fingerprints that one task searches at most.
GROUP_FINGERPRINTS = 20_000
NODE = 16


def text_fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text: a bit is 1 if it is set in over half the shingles' XXH64.

    Texts are lower-cased (A-Z) and cut into words; shingles are so many words
    joined by single spaces, repeats included. A shorter text is one shingle;
    a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest
    words = Words(texts, joined=True)
    out = np.zeros(len(texts), dtype=np.uint64)
    counts = np.diff(words.first_word)
    data = words.data.tobytes()
    starts, ends = words.starts, words.ends
    for i in np.flatnonzero(counts):
        first, last = words.first_word[i], words.first_word[i + 1]
        width = min(shingle_words, last - first)
        hashes = np.array([xxh64_intdigest(data[a:b], 42) for a, b in
                           zip(starts[first:last - width + 1].tolist(), ends[first + width - 1:last].tolist())], dtype="<u8")
        total = np.zeros(64, dtype=np.int64)
        for part in range(0, len(hashes), 65536):
            total += np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                                   bitorder="little").sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0]
    return out


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: Column | None = None) -> DataFrame:
    """doc_id, fingerprint (the 64 bits as a long) and key (a long, null if not given) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of_batches(batches):
            prints = text_fingerprints(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints), batch.column("key")], ["doc_id", "fingerprint", "key"])

    key = F.lit(None).cast("long") if key is None else key
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key")).mapInArrow(
        compute, "doc_id long, fingerprint long, key long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray sequence, in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order whose nodes hold the bits all members share.

    ``shared`` masks the bits that a match must have in common; they come
    first in the order, so each pattern of them fills neighbouring nodes.
    """

    def __init__(self, prints: np.ndarray, shared: int):
        self.shared = np.uint64(shared)
        order = np.lexsort((gray_rank(prints & ~self.shared), gray_rank(prints & self.shared)))
        self.prints = prints[order]
        # From the members up: the bits that are 1, and those that are 0, in all members below a node.
        self.levels = [(self.prints, ~self.prints)]
        while len(self.levels[-1][0]) > NODE:
            cuts = np.arange(0, len(self.levels[-1][0]), NODE)
            self.levels.append(tuple(np.bitwise_and.reduceat(bits, cuts) for bits in self.levels[-1]))

    def near(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query number, member number) that agree in the shared bits and differ in ``bits`` at most."""
        top = len(self.levels[-1][0])
        asked, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        for level in range(len(self.levels) - 1, -1, -1):
            ones, zeros = self.levels[level]
            # A query differs from every member where it is 0 and all are 1, or the other way round.
            differing = (ones[node] & ~queries[asked]) | (zeros[node] & queries[asked])
            near = ((differing & self.shared) == 0) & (np.bitwise_count(differing) <= bits)
            asked, node = asked[near], node[near]
            if level:
                children = node[:, None] * NODE + np.arange(NODE)
                inside = children < len(self.levels[level - 1][0])
                asked, node = np.repeat(asked, inside.sum(axis=1)), children[inside]
        return asked, node

    def links(self, bits: int, step: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect all members within ``bits``, fewer than there are members.

        Of the pairs found only those are kept that join two groups so far
        apart, however many pairs are close.
        """
        parent = list(range(len(self.prints)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        kept = []
        for start in range(0, len(self.prints), step):
            asked, found = self.near(self.prints[start:start + step], bits)
            asked = asked + start
            for a, b in zip(asked[found < asked].tolist(), found[found < asked].tolist()):
                a_root, b_root = root(a), root(b)
                if a_root != b_root:
                    parent[max(a_root, b_root)] = min(a_root, b_root)
                    kept.append((a, b))
        pairs = np.array(kept, dtype=np.int64).reshape(-1, 2)
        return self.prints[pairs[:, 0]], self.prints[pairs[:, 1]]


def block_masks(bits: int) -> list[int]:
    """Masks of the pairs of blocks: fingerprints within ``bits`` agree in one of them at least."""
    blocks = bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    part = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [part[i] | part[j] for i, j in combinations(range(blocks), 2)]


def as_long(bits: int) -> int:
    """64 bits as the signed number that a long column holds."""
    return bits - (1 << 64) if bits >> 63 else bits


def close_links(spark: SparkSession, prints: DataFrame, bits: int = MAX_BITS,
                group_fingerprints: int = GROUP_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``bits`` bits, directly or through others."""
    if not 0 <= bits <= 2:
        raise ValueError("fingerprints are compared at 0, 1 or 2 differing bits")
    masks = block_masks(bits)
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(number).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(as_long(mask))).alias("shared"))
        for number, mask in enumerate(masks)])).alias("key")).select("fingerprint", "key.*")
    sizes = stage_to_folder(spark, keyed.groupBy("pair", "shared").count().where("count > 1"), "group-sizes")
    small = sizes.where(F.col("count") <= group_fingerprints)
    buckets = max(1, -(-(small.agg(F.sum("count")).first()[0] or 0) // (len(masks) * group_fingerprints)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        index = GrayIndex(rows["fingerprint"].to_numpy().view(np.uint64), masks[rows["pair"].iloc[0]])
        a, b = index.links(bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    found = (keyed.join(small.drop("count"), ["pair", "shared"])
             .withColumn("bucket", F.pmod(F.xxhash64("shared"), F.lit(buckets)))
             .groupBy("pair", "bucket").applyInPandas(search, "a long, b long"))
    large = (keyed.join(sizes.where(F.col("count") > group_fingerprints).drop("count"), ["pair", "shared"], "left_semi")
             .select("fingerprint").distinct())
    flips = F.array(F.lit(0), *[F.lit(as_long(1 << bit)) for bit in range(64)])
    meeting = large.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = meeting.groupBy("middle").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    return found.unionByName(least.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a <> b"))


def fingerprint_classes(spark: SparkSession, prints: DataFrame, bits: int) -> DataFrame:
    """The distinct fingerprints with their other columns and class, the same for all that links connect."""
    roots = smallest_reachable(spark, close_links(spark, prints, bits))
    classes = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        *prints.columns, F.coalesce("root", "fingerprint").alias("class"))
    return stage_to_folder(spark, classes, "fingerprint-classes")


def near_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    component_id is the smallest doc_id that links lead to, the document's own
    included. Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows give repeated results; a null doc_id is never a component's
    id unless all its members' are null. An empty table gives an empty result.
    """
    rows = stage_to_folder(spark, with_fingerprints(docs, shingle_words), "fingerprints")
    prints = stage_to_folder(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    classes = fingerprint_classes(spark, prints, bits)
    ids = classes.groupBy("class").agg(F.min("least_id").alias("component_id"))
    return rows.join(classes.join(ids, "class").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Only texts make a group: rows without an id, or with the same one, stay
    apart unless their texts are close. A null doc_id comes last.
    """
    keyed = stage_to_folder(spark, docs.withColumn("_key", F.monotonically_increasing_id()), "near-documents")
    rows = with_fingerprints(keyed, shingle_words, F.col("_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "key")).alias("first")
    prints = stage_to_folder(spark, rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    kept = fingerprint_classes(spark, prints, bits).groupBy("class").agg(F.min("first").alias("first"))
    return keyed.join(kept.select(F.col("first.key").alias("_key")), "_key", "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate groups of the whole documents table."""
    return near_groups(spark, read_documents(spark, folder))
