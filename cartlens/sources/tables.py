"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema avoids schema inference (a full scan at scale)
and keeps column types stable when a file set drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BASKET_ROWS = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("checkout_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

BASKET_CSV_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STORE_EXPORT_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECOMMEND_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("products", T.ArrayType(T.StringType())),
    T.StructField("top_n", T.IntegerType()),
])

RULE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("product", T.StringType()),
    T.StructField("min_confidence", T.DoubleType()),
    T.StructField("min_lift", T.DoubleType()),
    T.StructField("sort_by", T.StringType()),
    T.StructField("row_limit", T.IntegerType()),
])

TAG_PATTERNS = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("tag", T.StringType()),
])

SHELF_PLAN = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("aisle", T.IntegerType()),
])

SCHEMAS = {
    "basket_rows": BASKET_ROWS,
    "basket_csv_lines": BASKET_CSV_LINES,
    "store_export_lines": STORE_EXPORT_LINES,
    "recommend_requests": RECOMMEND_REQUESTS,
    "rule_requests": RULE_REQUESTS,
    "tag_patterns": TAG_PATTERNS,
    "shelf_plan": SHELF_PLAN,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

