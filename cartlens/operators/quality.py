"""Data-quality and calendar profiles of the till feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3.6e9


def utc_month(ts, pattern: str = "yyyy-MM") -> F.Column:
    """'YYYY-MM' (or another pattern) of a timestamp in UTC, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def duplicate_message_report(rows: DataFrame) -> DataFrame:
    """Per store: messages, distinct baskets, repeats, and the most copies of one basket."""
    per_basket = rows.groupBy("store_code", "basket_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_basket.groupBy("store_code").agg(
        F.sum("copies").alias("n_messages"),
        F.count(F.lit(1)).alias("n_baskets"),
        F.max("copies").alias("max_copies"),
    ).select("store_code", "n_messages", "n_baskets",
             (F.col("n_messages") - F.col("n_baskets")).alias("n_repeats"), "max_copies")


def late_arrival_profile(rows: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per store: baskets, baskets received more than ``late_hours`` after checkout, longest lag."""
    lag = F.unix_micros("received_at") - F.unix_micros("checkout_at")
    # Messages of one basket are copies, so a whole-row hash aggregate keeps one each.
    one = rows.select("basket_id", "store_code", lag.alias("lag")).distinct()
    return one.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.count(F.when(F.col("lag") > F.lit(int(late_hours * MICROS_PER_HOUR)), True)).alias("n_late"),
        (F.max("lag") / F.lit(MICROS_PER_HOUR)).alias("max_lag_hours"),
    ).select("store_code", "n_baskets", "n_late", (F.col("n_late") / F.col("n_baskets")).alias("share_late"),
             "max_lag_hours")


def product_spelling_variants(baskets: DataFrame) -> DataFrame:
    """Lower-cased names with two or more spellings across baskets."""
    names = baskets.select(F.explode("items").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    per_key = names.groupBy(F.lower("name").alias("name_key")).agg(
        F.array_sort(F.collect_list("name")).alias("spellings"), F.sum("n").alias("n_baskets"))
    return (per_key.withColumn("n_spellings", F.size("spellings").cast("int"))
            .where(F.col("n_spellings") >= 2)
            .select("name_key", "spellings", "n_spellings", "n_baskets"))


def monthly_item_frequencies(baskets: DataFrame) -> DataFrame:
    """Per UTC checkout month and product: baskets holding it and its share of the month."""
    b = baskets.select(utc_month("checkout_at").alias("month"), "items")
    totals = b.groupBy("month").agg(F.count(F.lit(1)).alias("month_baskets"))
    counts = (b.select("month", F.explode("items").alias("product"))
              .groupBy("month", "product").agg(F.count(F.lit(1)).alias("n_baskets")))
    return (counts.join(F.broadcast(totals), "month")
            .select("month", "product", "n_baskets", (F.col("n_baskets") / F.col("month_baskets")).alias("share")))
