"""Compare the baskets of two sources by store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.cleaning import with_clean_items
from cartlens.sources.csv_lines import split_fields


def export_lines(lines: DataFrame) -> DataFrame:
    """Export lines that hold at least one product, with their basket's store, day and cleaned ``items``.

    Store and day are the second and third part of ``source_file``. Lines without a
    basket number are left out; ``unreadable_lines`` has them.
    """
    parts = F.split("source_file", "/")
    cells = (lines.where("basket_id is not null")
             .select("basket_id", F.get(parts, 1).alias("store_code"), F.get(parts, 2).alias("day"), "source_file", "line_no",
                     split_fields(F.col("line")).alias("cells")))
    return with_clean_items(cells).drop("cells").where(F.size("items") > 0)


def exported_baskets(lines: DataFrame) -> DataFrame:
    """Distinct (basket_id, store_code, day) of ``export_lines``."""
    return (export_lines(lines).groupBy("basket_id", "store_code", "day")
            .agg(F.count(F.lit(1)).alias("n_lines")).drop("n_lines"))


def unreadable_lines(lines: DataFrame) -> DataFrame:
    return lines.where("basket_id is null")


def missing_baskets(feed: DataFrame, exported: DataFrame) -> DataFrame:
    """Every basket of either source with its store, day, ``source`` and whether the other source ``lacks`` it.

    Baskets match by number alone.
    """
    def against(rows: DataFrame, other: DataFrame, source: str) -> DataFrame:
        known = other.select("basket_id").distinct().withColumn("_known", F.lit(True))
        return (rows.select("basket_id", "store_code", "day").join(known, "basket_id", "left")
                .select("basket_id", "store_code", "day", F.lit(source).alias("source"),
                        F.col("_known").isNull().alias("lacks")))

    return against(feed, exported, "feed").unionAll(against(exported, feed, "exports"))


def reconcile(compared: DataFrame) -> DataFrame:
    """Per store and day: baskets in each source and those that the other lacks."""
    count = lambda source, extra=F.lit(True): F.count(F.when((F.col("source") == source) & extra, True))
    return compared.groupBy("store_code", "day").agg(
        count("feed").alias("n_feed"), count("exports").alias("n_exported"),
        count("exports", F.col("lacks")).alias("n_missing_from_feed"),
        count("feed", F.col("lacks")).alias("n_missing_from_exports"))


def merge_sources(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per basket of the till feed or the store exports, each filling the gaps of the other.

    ``feed`` has cleaned baskets with their ``day``. What the feed knows of a basket stands; exports add its
    store where that is null, and whole baskets that the feed lacks. Of several lines of a basket the one with
    the earliest day counts, then by file and line number. ``items_differ`` tells whether both sources hold
    the basket, but with different sets of names.
    """
    order = F.struct(F.col("day").isNull().alias("undated"), "day", "source_file", "line_no")
    first = (export_lines(lines).groupBy("basket_id").agg(F.min_by(F.struct("store_code", "day", "items"), order).alias("line")))
    known = feed.select("basket_id", F.struct("store_code", "day", "items").alias("till"))
    in_feed, in_exports = F.col("till").isNotNull(), F.col("line").isNotNull()
    names = lambda side: F.array_sort(F.array_distinct(f"{side}.items"))
    items = F.when(in_feed, F.col("till.items")).otherwise(F.col("line.items"))
    return known.join(first, "basket_id", "full_outer").select(
        "basket_id", F.coalesce("till.store_code", "line.store_code").alias("store_code"),
        F.when(in_feed, F.col("till.day")).otherwise(F.col("line.day")).alias("day"),
        items.alias("items"), F.size(items).cast("int").alias("n_items"),
        F.when(in_feed & in_exports, "both").when(in_feed, "feed").otherwise("exports").alias("source"),
        F.when(in_feed & in_exports, names("till") != names("line")).alias("items_differ"))
