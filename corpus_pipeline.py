"""From raw documents to training sequences, in five stages.

1. Documents that the quality classifier rejects go: ill-formed and toxic ones.
2. Passages that repeat across documents keep their first occurrence.
3. Of each group of near-duplicate documents one stays.
4. Sources are mixed to their target weights.
5. The mix is packed into sequences of subword ids.

Each stage takes the documents that the one before kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import line_dedup, mixing, packing, quality, simhash
from churnscope.llm.frames import read_documents
from churnscope.plans.tables import stage_to_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality that are not toxic, judged by a model of the folder's labels."""
    return quality.kept_documents(spark, docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; n_chars follows the text."""
    return with_text_length(line_dedup.documents_without_repeats(spark, docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    return simhash.one_of_each_group(spark, docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; n_chars follows the text."""
    return with_text_length(mixing.mixed_documents(spark, docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document with its place in a training sequence."""
    return packing.packed_pieces(spark, docs)


def with_text_length(docs: DataFrame) -> DataFrame:
    """The documents with n_chars set to the length of their text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder before the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_to_folder(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
