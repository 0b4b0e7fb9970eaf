"""Jobs over the till feed with hand-worked results. All baskets are made up for the test."""

from pyspark.sql import functions as F

from cartlens.plans import recommend_jobs, rules_jobs
from cartlens.sources.tables import SCHEMAS
from cartlens.streaming.jobs import hourly_baskets_stream


def _append(spark, folder, rows):
    """Add (basket_id, checkout time, products) to the feed table as one more file."""
    table = spark.createDataFrame(rows, "basket_id long, at string, cells array<string>")
    at = F.to_timestamp(F.concat("at", F.lit("Z")))
    (table.select("basket_id", F.lit("ST1").alias("store_code"), at.alias("checkout_at"), at.alias("received_at"), "cells")
     .select(*SCHEMAS["basket_rows"].names).coalesce(1).write.mode("append").parquet(f"{folder}/basket_rows.parquet"))


def test_rules_of_only_one_month(spark, tmp_path):
    months = {"2026-01": [["tea", "milk"]] * 2 + [["jam"]] * 2, "2026-02": [["soap", "salt"], ["jam"]],
              "2026-12": [["tea", "milk"]] * 2 + [["jam", "bread"]] * 2}
    rows = [(f"{month}-10 12:00:00", basket) for month, baskets in months.items() for basket in baskets]
    _append(spark, tmp_path, [(i, *row) for i, row in enumerate(rows)])
    got = {(r.antecedents[0], r.consequents[0], r.month, r.lift)
           for r in rules_jobs.monthly_rule_drift(spark, str(tmp_path)).collect()}
    assert got == {("jam", "bread", "2026-12", 2.0), ("bread", "jam", "2026-12", 2.0)}


def test_hidden_products_are_suggested(spark, tmp_path):
    before = [["tea", "milk"]] * 2 + [["jam"]] * 2
    # Found; another product hidden; no rule for what is shown; too small to hide anything.
    after = [["tea", "milk"], ["milk", "jam"], ["jam", "tea"], ["tea"]]
    _append(spark, tmp_path, [(i, "2026-10-31 23:59:59", b) for i, b in enumerate(before)]
            + [(10 + i, "2026-11-01 00:00:00", b) for i, b in enumerate(after)])
    assert tuple(recommend_jobs.recommendation_holdout_eval(spark, str(tmp_path)).first()) == (3, 2, 1, 1 / 3)


def test_late_baskets_count_in_their_hour(spark, tmp_path):
    _append(spark, tmp_path, [(1, "2026-01-01 10:05:00", ["tea"]), (2, "2026-01-20 09:00:00", ["tea"])])
    _append(spark, tmp_path, [(1, "2026-01-01 10:05:00", ["tea"]), (3, "2026-01-01 10:59:59", ["jam"]),
                              (4, "2026-03-30 08:00:00", ["tea"])])
    hourly_baskets_stream(spark, f"{tmp_path}/basket_rows.parquet", f"{tmp_path}/out", f"{tmp_path}/progress", max_files=1)
    hour = F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()), "MM-dd HH")
    got = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").select(hour, "n_baskets").collect()}
    assert got == {("01-01 10", 2), ("01-20 09", 1)}  # the hour in March is not complete yet
