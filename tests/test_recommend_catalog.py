"""Recommendation, rule exploration and the storefront catalogue."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators import catalog, recommend as rec, rules as R

RULES = [(["rice", "tofu"], ["soy sauce"], 0.04, 0.55, 2.2), (["tofu"], ["noodles"], 0.06, 0.35, 1.7),
         (["charcoal"], ["lighter"], 0.01, 0.80, 4.0)]


@pytest.fixture()
def rules(spark):
    return spark.createDataFrame(RULES, "antecedents array<string>, consequents array<string>, support double, "
                                        "confidence double, lift double")


def _recs(spark, rules, items, top_n=5):
    b = spark.createDataFrame([(0, items)], "basket_id long, items array<string>")
    return [r.product for r in rec.recommend(b, rules, top_n).orderBy("rank").collect()]


def test_search_threshold_and_explore(spark, rules):
    assert R.search_rules(rules, "tofu").count() == 2
    assert R.search_rules(rules, " CHARCOAL ").count() == 1
    assert R.search_rules(rules, "nope").count() == 0
    assert R.search_rules(rules, "  ").count() == 3
    assert sorted(r.lift for r in R.threshold_rules(rules, 0.5, 2.0).collect()) == [2.2, 4.0]
    assert R.explore_rules(rules, sort_by="confidence", limit=1).first().confidence == 0.8
    assert R.explore_rules(rules, limit=2).count() == 2
    assert R.explore_rules(rules, sort_by="price").orderBy("rank").first().lift == 4.0


def test_recommend_orders_by_coverage_then_lift(spark, rules):
    assert _recs(spark, rules, ["tofu", "rice"]) == ["soy sauce", "noodles"]
    assert "soy sauce" not in _recs(spark, rules, ["Tofu", "rice", "SOY SAUCE"])
    assert _recs(spark, rules, ["tofu"]) == ["noodles", "soy sauce"]
    assert len(_recs(spark, rules, ["tofu"], 1)) == 1
    assert _recs(spark, rules, []) == []


def test_requests_are_validated(spark, rules):
    reqs = spark.createDataFrame([(1, None, ["tofu"], None), (2, None, [], 5), (3, None, [" TOFU "], 0),
                                  (1, None, ["tofu"], None)],
                                 "request_id long, requested_at timestamp, products array<string>, top_n int")
    valid = rec.validate_requests(reqs)
    assert valid.count() == 3
    answers = rec.answer_requests(valid, rules).collect()
    assert {r.request_id for r in answers} == {1}


def test_rule_products_and_top_antecedent(spark, rules):
    assert sorted(r.product for r in R.rule_products(rules).collect()) == \
        ["charcoal", "lighter", "noodles", "rice", "soy sauce", "tofu"]
    seed = rec.top_antecedent_seed(rules).first()
    assert (seed.seed_product, seed.seed_rules) == ("tofu", 2)


def test_tags_follow_pattern_order(spark):
    patterns = spark.createDataFrame([(1, r"\bcream\b", "dairy"), (2, r"\bice cream\b", "frozen"),
                                      (3, r"\bberry\b", "fruit")], "priority int, pattern string, tag string")
    products = spark.createDataFrame([("ice creams",), ("Blueberries",), ("wild berries",), ("crème",)], "product string")
    got = {r.product: (r.tag, r.priority) for r in catalog.tag_products(products, patterns).collect()}
    assert got["ice creams"] == ("dairy", 1)
    assert got["wild berries"] == ("fruit", 3)
    assert got["Blueberries"] == ("other", None)
    assert got["crème"] == ("other", None)


def test_segment_summary_and_aisles(spark):
    seg = spark.createDataFrame([("p", 0), ("q", 0), ("r", 0), ("s", 1), ("t", 1)], "product string, aisle int")
    freq = spark.createDataFrame([("p", 3), ("q", 9), ("r", 7), ("s", 2), ("t", 4)], "product string, frequency long")
    got = {r.aisle: r for r in catalog.segment_summary(seg, freq, 1).collect()}
    assert got[0].top_products == ["q"] and got[0].share == pytest.approx(0.6) and got[1].size == 2
    unseg = spark.createDataFrame([("z",)], "product string")
    aisles = {r.id: r for r in catalog.build_aisles(seg, unseg).collect()}
    assert aisles[-1].name == "Other products" and aisles[0].name == "Aisle 1"
    hits = catalog.search_catalog(catalog.build_aisles(seg, unseg), " Z ").collect()
    assert [(h.id, h.n_hits) for h in hits] == [(-1, 1)]
    assert catalog.build_aisles(seg, unseg.limit(0)).where(F.col("id") == -1).count() == 0
