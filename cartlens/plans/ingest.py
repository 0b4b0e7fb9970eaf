"""Ingest jobs: raw till feed and CSV exports into clean basket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import profile, reconcile
from cartlens.operators.quality import utc_month
from cartlens.plans.common import BASKETS_CTE, baskets, raw_rows
from cartlens.session import new_work_path
from cartlens.sources import csv_lines
from cartlens.sources.feed import clean_feed
from cartlens.sources.results import read_table_at, write_table
from cartlens.sources.tables import read_table


def basket_feed_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the till feed and write the basket table (one row per basket_id).

    Reads the feed with its declared schema, cleans every message's cells,
    merges repeated messages of a basket, drops baskets left empty, and writes
    the table to ``out_path`` (a fresh folder under the shared checkpoint folder
    by default). Returns the table as written.
    """
    out_path = out_path or new_work_path(spark, "baskets")
    write_table(clean_feed(raw_rows(spark, data_dir)), out_path)
    return read_table_at(spark, out_path)


def basket_file_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse CSV export lines per file, drop detected headers, clean, write baskets."""
    out_path = out_path or new_work_path(spark, "file_baskets")
    lines = read_table(spark, data_dir, "basket_csv_lines")
    write_table(csv_lines.ingest_csv_lines(lines), out_path)
    return read_table_at(spark, out_path)


def read_basket_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cells of every non-blank export line, with per-file width."""
    return csv_lines.read_basket_csv(read_table(spark, data_dir, "basket_csv_lines"))


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: is its first non-blank line a header?"""
    return csv_lines.detect_headers(csv_lines.parse_lines(read_table(spark, data_dir, "basket_csv_lines")))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per raw position over every feed message."""
    return profile.missing_profile(raw_rows(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, raw width, cleaned baskets and distinct products in one row."""
    rows = raw_rows(spark, data_dir)
    return profile.ingest_summary(rows, baskets(spark, data_dir))


def basket_sources_reconcile(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Baskets that the store exports or the till feed lack, by store and day.

    Also writes the missing baskets and the export lines without a basket number.
    """
    out_path = out_path or new_work_path(spark, "reconcile")
    lines = read_table(spark, data_dir, "store_export_lines")
    # The products of a basket do not matter here, so only what is compared is cached.
    feed = (clean_feed(raw_rows(spark, data_dir))
            .select("basket_id", "store_code", utc_month("checkout_at", "yyyy-MM-dd").alias("day")).persist())
    write_table(reconcile.unreadable_lines(lines), f"{out_path}/unreadable_lines")
    write_table(reconcile.missing_baskets(feed, reconcile.exported_baskets(lines)), f"{out_path}/compared")
    compared = read_table_at(spark, f"{out_path}/compared")
    write_table(compared.where("lacks").drop("lacks"), f"{out_path}/missing_baskets")
    return reconcile.reconcile(compared)


def basket_sources_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One complete basket table from the till feed and the store exports.

    Writes ``<out>/baskets``, ``<out>/unreadable_lines`` (export lines without a basket number) and
    ``<out>/disagreements`` (baskets whose sources hold different products).
    """
    out_path = out_path or new_work_path(spark, "merged_baskets")
    lines = read_table(spark, data_dir, "store_export_lines")
    feed = baskets(spark, data_dir).withColumn("day", utc_month("checkout_at", "yyyy-MM-dd"))
    write_table(reconcile.unreadable_lines(lines), f"{out_path}/unreadable_lines")
    write_table(reconcile.merge_sources(feed, lines), f"{out_path}/baskets")
    merged = read_table_at(spark, f"{out_path}/baskets")
    write_table(merged.where("items_differ"), f"{out_path}/disagreements")
    return merged


# The same results stated in DuckDB SQL (input tables registered as views), for the tests.
MISSING_PROFILE_SQL = """
WITH w AS (SELECT count(*) AS n_rows, greatest(coalesce(max(len(cells)), 0), 1) AS w FROM basket_rows),
present AS (SELECT p - 1 AS position, count(*) AS n_present
            FROM (SELECT unnest(cells) AS cell, generate_subscripts(cells, 1) AS p FROM basket_rows)
            WHERE cell IS NOT NULL GROUP BY p)
SELECT g.position::INTEGER AS position, w.n_rows, (w.n_rows - coalesce(present.n_present, 0))::BIGINT AS n_missing,
       (w.n_rows - coalesce(present.n_present, 0)) / w.n_rows AS share_missing
FROM w, (SELECT unnest(range(0, (SELECT w FROM w))) AS position) g
LEFT JOIN present ON present.position = g.position"""

INGEST_SUMMARY_SQL = f"""WITH {BASKETS_CTE}
SELECT (SELECT count(*) FROM basket_rows) AS raw_rows,
       (SELECT count(DISTINCT basket_id) FROM basket_rows) AS distinct_baskets,
       (SELECT coalesce(max(len(cells)), 0) FROM basket_rows)::INTEGER AS raw_width,
       (SELECT count(*) FROM baskets) AS n_baskets,
       (SELECT count(DISTINCT item) FROM (SELECT unnest(items) AS item FROM baskets)) AS n_products,
       (SELECT count(DISTINCT basket_id) FROM basket_rows) - (SELECT count(*) FROM baskets) AS n_dropped"""
