"""Jobs on the till feed move every message once and cache no more than they read again."""

import datetime as dt

import pytest

from cartlens.functions.cleaning import has_items, with_clean_items
from cartlens.operators.recommend import answer_requests, recommend, validate_requests
from cartlens.plans import catalog_jobs, ingest
from cartlens.plans.common import raw_rows
from cartlens.sources.feed import clean_feed
from cartlens.sources.tables import SCHEMAS
from cartlens.streaming.jobs import clean_basket_stream, product_counts


@pytest.fixture
def feed_dir(spark, tmp_path):
    """A small made-up feed with a repeated message, a shelf plan and store exports."""
    at = dt.datetime(2026, 3, 1, 12)
    rows = [(i, f"S{i % 2}", at, at, ["Tea", " milk ", None, "nan"] if i % 3 else ["Tea"]) for i in [*range(9), 4, 4]]
    tables = {"basket_rows": rows, "shelf_plan": [("Tea", 0), ("milk", 1), ("soap", 1)],
              "store_export_lines": [("x/S0/2026-03-01/a.csv", 1, 2, "Tea,milk"), ("x/S1/2026-03-01/b.csv", 1, 77, "Tea")]}
    for name, found in tables.items():
        spark.createDataFrame(found, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_cleaning_takes_one_exchange(spark, feed_dir):
    cleaned = clean_feed(raw_rows(spark, feed_dir))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(basket_id") == plan.count("Exchange") == 1
    assert sorted(r.basket_id for r in cleaned.collect()) == list(range(9))


def test_streams_clean_after_the_exchange(spark, feed_dir):
    cleaned = clean_basket_stream(raw_rows(spark, feed_dir))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "array_position(" in plan[:plan.index("Exchange")] and "array_position(" not in plan[plan.index("Exchange"):]
    assert "array_position(transform(" not in plan  # names are lower-cased once per basket, not once per item
    assert sorted((r[0], r[1]) for r in cleaned.select("basket_id", "items").collect()) == \
        [(i, ["Tea", "milk"] if i % 3 else ["Tea"]) for i in range(9)]


def test_messages_without_a_product_are_found_before_cleaning(spark):
    # Made-up cells: placeholders, white space and nulls in several mixtures.
    cells = [None, [], [None], [" nan ", "-"], [None, "\u00a0"], ["NULL", None, " Tea"], ["tea", "Tea", "milk"], ["n/a", "soap"]]
    rows = spark.createDataFrame(list(enumerate(cells)), "id int, cells array<string>")
    got = with_clean_items(rows.withColumn("any", has_items())).orderBy("id").collect()
    assert [r["items"] for r in got] == [[], [], [], [], [], ["Tea"], ["tea", "milk"], ["soap"]]
    assert [r["any"] for r in got] == [bool(r["items"]) for r in got]


def test_aisle_summary_does_not_cache_the_baskets(spark, feed_dir):
    assert catalog_jobs.largest_segment(spark, feed_dir).collect()[0].top_products == ["milk", "soap"]
    assert not clean_feed(raw_rows(spark, feed_dir)).storageLevel.useMemory


def test_reconciliation_does_not_cache_the_products(spark, feed_dir):
    got = {(r.store_code, r.day): tuple(r)[2:] for r in ingest.basket_sources_reconcile(spark, feed_dir).collect()}
    assert got == {("S0", "2026-03-01"): (5, 1, 0, 4), ("S1", "2026-03-01"): (4, 1, 1, 4)}
    assert not clean_feed(raw_rows(spark, feed_dir)).storageLevel.useMemory


def test_answers_read_the_requests_once(spark, tmp_path):
    requests = [(1, dt.datetime(2026, 3, 1), ["Tea"], 1), (2, dt.datetime(2026, 3, 1), ["tea"], None)]
    spark.createDataFrame(requests, SCHEMAS["recommend_requests"]).write.parquet(f"{tmp_path}/requests")
    rules = spark.createDataFrame([(["tea"], ["milk"], 0.5, 2.0), (["tea"], ["soap"], 0.4, 1.9)],
                                  "antecedents array<string>, consequents array<string>, confidence double, lift double")
    answers = answer_requests(validate_requests(spark.read.parquet(f"{tmp_path}/requests")), rules)
    assert answers._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert sorted((r.request_id, r.rank, r["product"]) for r in answers.collect()) == [(1, 1, "milk"), (2, 1, "milk"), (2, 2, "soap")]


def test_offers_are_ranked_without_their_facts(spark):
    baskets = spark.createDataFrame([(1, ["tea"])], "basket_id long, items array<string>")
    rules = spark.createDataFrame([(["tea"], ["milk"], 0.5, 2.0)], "antecedents array<string>, consequents array<string>, confidence double, lift double")
    products = recommend(baskets, rules).select("basket_id", "product")
    assert "min_by(" not in products._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in products.collect()] == [(1, "milk")]


def test_counting_streamed_products_cleans_no_basket_twice(spark, feed_dir):
    cleaned = clean_basket_stream(raw_rows(spark, feed_dir))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (cleaned, product_counts(cleaned))]
    assert plans[0].count("array_position(") == plans[1].count("array_position(")
    assert {tuple(r) for r in product_counts(cleaned).collect()} == {("Tea", 9), ("milk", 6)}
