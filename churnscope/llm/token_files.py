"""Counting tokens per document in flat token files that have no index.

A token file is a row of little-endian 16-bit ids in which one id ends each
document. It is read in blocks of fixed size, and a document may begin in one
block and end in a later one. Each block finds its closing ids in one vector
comparison; running totals over the blocks, one small row each, then tell how
many documents ended before a block and how long the open one already is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import RANKS_FILE, Encoder, pieces_of_batches, read_ranks, tokenizer_folder
from churnscope.plans.tables import stage_to_folder

END_ID = 50_256
# Ids in a block, 2 bytes each.
BLOCK_IDS = 1 << 19


def write_token_blocks(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None,
                       end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> tuple[DataFrame, DataFrame]:
    """Documents as flat token files, one per task, kept as rows of one block each.

    Returns ``blocks`` (file, block, ids) and ``order`` (file, ordinal,
    doc_id): which document stands where in its file, without any offset.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or f"{tokenizer_folder()}/{RANKS_FILE}"))
    end = end_id.to_bytes(2, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_block, file, block = Encoder(ranks.value, width=2), bytearray(), None, 0

        def rows(ready: list[bytes], ids: list) -> pa.RecordBatch:
            numbers = list(range(block, block + len(ready)))
            return pa.RecordBatch.from_arrays(
                [pa.array([file] * (len(ready) + bool(ids)), pa.int32()), pa.array(numbers + [None] * bool(ids), pa.int64()),
                 pa.array(ready + [None] * bool(ids), pa.binary()), pa.array([None] * len(ready) + [ids] * bool(ids), pa.list_(pa.int64()))],
                ["file", "block", "ids", "doc_ids"])

        for batch in pieces_of_batches(batches):
            file = batch.column("file")[0].as_py()
            for text in batch.column("text").to_pylist():
                open_block += encoder.text(text or "") + end
            whole = len(open_block) // (2 * block_ids)
            ready = [bytes(open_block[2 * block_ids * i:2 * block_ids * (i + 1)]) for i in range(whole)]
            del open_block[:2 * block_ids * whole]
            yield rows(ready, batch.column("doc_id").to_pylist())
            block += whole
        if open_block:
            yield rows([bytes(open_block)], [])

    placed = docs.select(F.spark_partition_id().alias("file"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    written = placed.mapInArrow(write, "file int, block long, ids binary, doc_ids array<long>")
    # The lists of a file's documents follow each other as they were written.
    written = stage_to_folder(spark, written.withColumn("written", F.monotonically_increasing_id()), "token-files")
    lists = written.where("doc_ids IS NOT NULL")
    before = Window.partitionBy("file").orderBy("written").rowsBetween(Window.unboundedPreceding, -1)
    starts = lists.select("file", "doc_ids", F.coalesce(F.sum(F.size("doc_ids")).over(before), F.lit(0)).alias("start"))
    order = starts.select("file", "start", F.posexplode("doc_ids").alias("i", "doc_id")).select(
        "file", (F.col("start") + F.col("i")).alias("ordinal"), "doc_id")
    return written.where("ids IS NOT NULL").select("file", "block", "ids"), order


def count_document_tokens(blocks: DataFrame, end_id: int = END_ID) -> DataFrame:
    """One row per document of the token files: file, ordinal (from 0), start and n_tokens.

    ``start`` is the place of its first id in the file; n_tokens leaves out the
    closing id. Ids after a file's last closing id are a document too. Blocks
    may differ in size and may be empty.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, sizes = [], []
            for ids in batch.column("ids").to_pylist():
                ids = np.frombuffer(ids or b"", dtype="<u2")
                ends.append(np.flatnonzero(ids == end_id))
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()),
                                              pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "size", "ends"])

    found = blocks.select("file", "block", "ids").mapInArrow(scan, "file int, block long, size long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.col("offset") + F.element_at("ends", -1)
    stitched = found.select(
        "*", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"))
    stitched = stitched.withColumn("last_end", F.when(F.size("ends") > 0, last_end))
    stitched = stitched.withColumn("open_from", F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)))
    each = stitched.select("file", "offset", "documents", "open_from", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open_from")).otherwise(F.col("offset") + F.get("ends", F.col("i") - 1) + 1)
    closed = each.select("file", (F.col("documents") + F.col("i")).alias("ordinal"), start.alias("start"),
                         (F.col("offset") + F.col("end") - start).alias("n_tokens"))
    files = stitched.groupBy("file").agg(F.sum("size").alias("size"), F.sum(F.size("ends")).alias("ordinal"),
                                         F.coalesce(F.max("last_end") + 1, F.lit(0)).alias("start"))
    unclosed = files.where("size > start").select("file", "ordinal", "start", (F.col("size") - F.col("start")).alias("n_tokens"))
    return closed.unionByName(unclosed)


def token_counts(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, file, ordinal, start and n_tokens in the token files made of the documents.

    A null or empty text has no tokens. Repeated rows are written, and
    counted, each. Other columns are ignored; an empty table gives no rows.
    """
    blocks, order = write_token_blocks(spark, docs, ranks_path)
    return order.join(count_document_tokens(blocks), ["file", "ordinal"]).select("doc_id", "file", "ordinal", "start", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return token_counts(spark, read_documents(spark, folder))
