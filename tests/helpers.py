import datetime
import math

from churnscope.sources.events import parse_lines


def make_lines(spark, files):
    """A lines frame from {file name: [line text, ...]}."""
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no int, raw string")


def parsed_events(lines):
    from pyspark.sql import functions as F
    return parse_lines(lines).where(F.col("problem").isNull())


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows(df):
    out = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def ts(text):
    return datetime.datetime.fromisoformat(text).strftime("%Y-%m-%d %H:%M:%S.%f")
