"""Each job against its result stated in DuckDB SQL, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from compare import assert_same_rows

from cartlens.plans import catalog_jobs, ingest, profiling, recommend_jobs, rules_jobs, segment_jobs

CASES = [
    (ingest.missing_profile, ingest.MISSING_PROFILE_SQL),
    (ingest.ingest_summary, ingest.INGEST_SUMMARY_SQL),
    (rules_jobs.frequent_itemsets, rules_jobs.FREQUENT_ITEMSETS_SQL),
    (rules_jobs.association_rules_job, rules_jobs.ASSOCIATION_RULES_SQL),
    (rules_jobs.rule_metrics, rules_jobs.RULE_METRICS_SQL),
    (rules_jobs.top_itemsets, rules_jobs.TOP_ITEMSETS_SQL),
    (rules_jobs.top_rules, rules_jobs.TOP_RULES_SQL),
    (rules_jobs.top_combinations, rules_jobs.TOP_COMBINATIONS_SQL),
    (rules_jobs.scale_rule_metrics, rules_jobs.SCALE_RULE_METRICS_SQL),
    (rules_jobs.rule_products, rules_jobs.RULE_PRODUCTS_SQL),
    (rules_jobs.search_rules, rules_jobs.SEARCH_RULES_SQL),
    (rules_jobs.threshold_rules, rules_jobs.THRESHOLD_RULES_SQL),
    (rules_jobs.explore_rules, rules_jobs.EXPLORE_RULES_SQL),
    (rules_jobs.store_association_rules, rules_jobs.STORE_ASSOCIATION_RULES_SQL),
    (rules_jobs.rule_requests_answers, rules_jobs.RULE_REQUESTS_ANSWERS_SQL),
    (profiling.weighted_baskets, profiling.WEIGHTED_BASKETS_SQL),
    (profiling.basket_sizes, profiling.BASKET_SIZES_SQL),
    (profiling.item_frequencies, profiling.ITEM_FREQUENCIES_SQL),
    (profiling.basket_size_histogram, profiling.BASKET_SIZE_HISTOGRAM_SQL),
    (profiling.basket_summary, profiling.BASKET_SUMMARY_SQL),
    (profiling.top_items, profiling.TOP_ITEMS_SQL),
    (profiling.one_hot_encode, profiling.ONE_HOT_ENCODE_SQL),
    (profiling.duplicate_message_report, profiling.DUPLICATE_MESSAGE_REPORT_SQL),
    (profiling.late_arrival_profile, profiling.LATE_ARRIVAL_PROFILE_SQL),
    (profiling.product_spelling_variants, profiling.PRODUCT_SPELLING_VARIANTS_SQL),
    (profiling.monthly_item_frequencies, profiling.MONTHLY_ITEM_FREQUENCIES_SQL),
    (segment_jobs.co_occurrence, segment_jobs.CO_OCCURRENCE_SQL),
    (segment_jobs.eligible_products, segment_jobs.ELIGIBLE_PRODUCTS_SQL),
    (recommend_jobs.match_rules, recommend_jobs.MATCH_RULES_SQL),
    (recommend_jobs.recommend, recommend_jobs.RECOMMEND_SQL),
    (catalog_jobs.unsegmented_products, catalog_jobs.UNSEGMENTED_PRODUCTS_SQL),
    (catalog_jobs.build_aisles, catalog_jobs.BUILD_AISLES_SQL),
    (catalog_jobs.search_catalog, catalog_jobs.SEARCH_CATALOG_SQL),
    (catalog_jobs.tag_products, catalog_jobs.TAG_PRODUCTS_SQL),
    (catalog_jobs.aisle_affinity, catalog_jobs.AISLE_AFFINITY_SQL),
    (rules_jobs.rule_threshold_grid, rules_jobs.RULE_THRESHOLD_GRID_SQL),
    (catalog_jobs.segment_summary, catalog_jobs.SEGMENT_SUMMARY_SQL),
    (catalog_jobs.largest_segment, catalog_jobs.LARGEST_SEGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


ODD_CASES = [c for c in CASES if c[0] in (
    profiling.item_frequencies, ingest.ingest_summary, ingest.missing_profile, rules_jobs.association_rules_job,
    profiling.duplicate_message_report, recommend_jobs.recommend, catalog_jobs.tag_products,
    catalog_jobs.aisle_affinity, rules_jobs.rule_threshold_grid)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same_rows(job(spark, odd), odd, sql)


def test_default_rules_are_not_empty(spark, small_dir):
    assert rules_jobs.association_rules_job(spark, small_dir).count() > 0
