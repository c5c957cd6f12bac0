"""The quality classifier: held-out accuracy, shrinkage and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from churnscope.llm import quality
from churnscope.llm.frames import read_documents


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    training = labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 0)
    held_out = labels.join(training, "doc_id", "left_anti")
    judged = quality.classify(spark, docs, training).join(held_out.withColumnRenamed("toxic", "is_toxic"), "doc_id").toPandas()
    clean = (judged.quality == 1) & (judged.is_toxic == 0)
    assert len(judged) > 1000
    assert judged.kept[clean].mean() > 0.97
    assert (~judged.kept[~clean]).mean() > 0.9


def test_sites_with_few_documents_stay_near_the_prior(spark):
    rows = [("big", "a", 3.0)] * 200 + [("small", "a", 3.0)] + [("other", None, -3.0)] * 200
    scored = spark.createDataFrame(rows, "source string, lang string, e double")
    site = {r.source: r.e_site for r in quality.with_site_posteriors(scored, ["source", "lang"], "e").distinct().collect()}
    assert site["big"] > 1 > site["small"] > 0 > site["other"]


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (2, "", "s", "en", 2), (2, "", "s", "en", 2), (None, "x " * 60000, "s", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept int")
    labels = spark.createDataFrame([(2, 1, None), (9, 0, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")
    assert quality.classify(spark, docs, labels).count() == 4
    assert quality.classify(spark, docs, labels.limit(0)).where("kept").count() == 4
    assert quality.classify(spark, docs.limit(0), labels).count() == 0
    assert quality.kept_documents(spark, docs, labels.limit(0)).columns == docs.columns


@pytest.mark.parametrize("text", ["", "a", "ß"])
def test_features_of_short_texts(text):
    import pyarrow as pa
    assert quality.text_features(pa.array([text, None]), {}).shape == (2, quality.SHAPES)
