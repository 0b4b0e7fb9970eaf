"""Saving and loading mined results.

Tables are Parquet. CSV exports follow the spreadsheet layout users expect: a set is one cell, its
sorted names joined by ', ' (see ``name_sets`` for names that hold a separator themselves). Both forms
hold every row and give every product name back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.name_sets import join_names, split_names
from cartlens.sources.versions import current_version

ITEMSETS_SCHEMA = "itemsets array<string>, n_items int, freq bigint, support double"
RULE_METRIC_COLUMNS = ["support", "confidence", "lift", "antecedent_support", "consequent_support",
                       "leverage", "conviction", "zhangs_metric", "jaccard", "certainty", "kulczynski"]
SEGMENTS_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
])

# CSV options that keep names byte for byte: RFC 4180 quote doubling, no trimming, line breaks inside cells.
CSV_OPTIONS = {"multiLine": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_table_at(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read a saved table; a missing path raises rather than giving an empty table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_itemsets_csv(itemsets: DataFrame, path: str) -> None:
    (itemsets.select("support", join_names(F.col("itemsets")).alias("itemsets"))
     .write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true").csv(path))


def read_itemsets_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (spark.read.options(**CSV_OPTIONS).option("header", "true")
           .schema("support double, itemsets string").csv(path))
    return raw.select(split_names(F.col("itemsets")).alias("itemsets"), "support")


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(F.array_sort(F.array_distinct("itemsets")).alias("itemsets"),
                     F.col("n_items").cast("int"), F.col("freq").cast("long"), F.col("support").cast("double"))


def write_rules_csv(rules: DataFrame, path: str) -> None:
    metrics = [c for c in RULE_METRIC_COLUMNS if c in rules.columns]
    (rules.select(join_names(F.col("antecedents")).alias("antecedents"), join_names(F.col("consequents")).alias("consequents"),
                  *metrics)
     .write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true").csv(path))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rules CSV by column name; 'inf' and 'Infinity' both read as infinity."""
    header = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path).columns
    metrics = [c for c in header if c not in ("antecedents", "consequents")]
    schema = ", ".join(f"`{c}` {'string' if c in ('antecedents', 'consequents') else 'double'}" for c in header)
    raw = (spark.read.options(**CSV_OPTIONS).option("header", "true").option("positiveInf", "inf")
           .option("negativeInf", "-inf").option("enforceSchema", "false").schema(schema).csv(path))
    return raw.select(split_names(F.col("antecedents")).alias("antecedents"), split_names(F.col("consequents")).alias("consequents"),
                      *metrics)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule table, plain or saved in versions (then the newest complete one)."""
    df = spark.read.parquet(current_version(spark, path) or path)
    metrics = [c for c in df.columns if c not in ("antecedents", "consequents")]
    return df.select(F.array_sort(F.array_distinct("antecedents")).alias("antecedents"),
                     F.array_sort(F.array_distinct("consequents")).alias("consequents"),
                     *[F.col(c).cast("double") for c in metrics if c in RULE_METRIC_COLUMNS],
                     *[F.col(c) for c in metrics if c not in RULE_METRIC_COLUMNS])


def write_segments_csv(segments: DataFrame, path: str) -> None:
    (segments.select("product", "frequency", "cluster")
     .write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true").csv(path))


def read_segments_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.options(**CSV_OPTIONS).option("header", "true")
            .option("enforceSchema", "false").schema(SEGMENTS_SCHEMA).csv(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(path)
