"""Packing documents into fixed-length sequences by the sum-of-squares rule.

Each document becomes its subword ids and a closing id. Documents longer than
a sequence are cut into full sequences, with the rest as their first piece.
Pieces are then placed one after another, each where the sum over all gap
sizes of the squared number of open sequences with that gap becomes smallest.
Only lengths matter for that, so the ids themselves are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import RANKS_FILE, Encoder, pieces_of_batches, read_ranks, tokenizer_folder
from churnscope.plans.tables import stage_to_folder

LENGTH, END_ID = 2048, 0
# The vocabulary has one string that is an id of its own wherever it stands in a text.
MARK, MARK_ID = "<|endoftext|>", 50256
# Pieces that one task places. More pieces in a group waste fewer gaps; each takes about 10 microseconds.
GROUP_PIECES = 200_000


def cut_points(tokens: int, length: int) -> list[int]:
    """Starts of a document's pieces: all but the first are full."""
    first = (tokens - 1) % length + 1
    return [0, *range(first, tokens, length)]


def document_pieces(docs: DataFrame, ranks: list[tuple[str, int]], length: int, end_id: int,
                    keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, where asked for, the ids."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    names = schema.replace(",", "").split()[::2]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, mark = Encoder(shared.value), end_id.to_bytes(4, "little"), MARK_ID.to_bytes(4, "little")
        for batch in pieces_of_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(mark.join([encoder.text(part) for part in (text or "").split(MARK)]) + end)
                starts = cut_points(len(ids) // 4, length)
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), *[bytes(own)] * keep_ids))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int32() if n == "piece" else pa.int64())
                                              for n, c in zip(names, zip(*rows))], names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def place(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the order given.

    Putting a piece of size s into a sequence with gap g takes one sequence
    from gap g and adds one to gap g - s. With n open sequences per gap, the
    sum of squares changes by 2 * (n[g - s] - n[g]) + 2; a full sequence no
    longer counts. Equal changes go to the tightest gap. A new sequence starts
    only where no open one has room, because the fewest sequences are wanted.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    counts = np.zeros(length + 1, dtype=np.int64)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    made = 0
    never = np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        gap = length
        if size < length:
            change = counts[:length - size] - counts[size:length]
            change[0] = -counts[size]
            change[counts[size:length] == 0] = never
            best = int(change.argmin())
            if change[best] != never:
                gap = best + size
        if gap == length:
            number, made = made, made + 1
        else:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = number, length - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def pack(spark: SparkSession, pieces: DataFrame, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces (any frame with doc_id, piece and length).

    Pieces are dealt at random, by a hash of their id, into groups of about
    ``group_pieces``; each group is packed by one task, longest pieces first.
    Full pieces are sequences of their own. Offsets have no gaps from 0 on.
    """
    groups = max(1, round(pieces.where(F.col("length") < length).count() / group_pieces))
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    names = [*pieces.columns, "sequence_id", "offset"]

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, rows["offset"] = place(rows["length"].to_numpy(), length)
        rows["sequence_id"] = sequence * groups + rows["pack_group"]
        return rows[names]

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return grouped.groupBy("pack_group").applyInPandas(fill, schema)


def packed_pieces(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None,
                  length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Documents packed into sequences: one row per piece with its sequence and offset.

    A null or empty text is its closing id alone. Repeated rows are packed
    each. Other columns are ignored; an empty table gives no rows.
    """
    ranks = read_ranks(ranks_path or f"{tokenizer_folder()}/{RANKS_FILE}")
    return pack(spark, stage_to_folder(spark, document_pieces(docs, ranks, length, end_id), "pieces"), length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed into sequences of at most 2048 ids."""
    return packed_pieces(spark, read_documents(spark, folder))
