"""Rule tables: saved, absent and refreshed; support fallback; jobs that answer from saved rules."""

import pytest

from cartlens.operators.mining import Miner, adaptive_mining
from cartlens.operators.segments import best_labellings
from cartlens.plans import pipeline, recommend_jobs, rules_jobs

# Made up: tea and scones are bought together in 5 of 2,000 baskets and never apart.
BASKETS = [["tea", "scones"]] * 5 + [["bread"]] * 1995


@pytest.fixture(scope="module")
def baskets(spark):
    return spark.createDataFrame(list(enumerate(BASKETS)), "basket_id long, items array<string>").persist()


def _pairs(rules):
    return {(r.antecedents[0], r.consequents[0]): r.lift for r in rules.collect()}


@pytest.mark.parametrize("copies, used", [(6, 0.003), (5, 0.002), (2, 0.001), (1, 0.0005)])
def test_support_falls_until_a_rule_appears(spark, copies, used):
    rows = [["tea", "scones"]] * copies + [["bread"]] * (2000 - copies)
    table = spark.createDataFrame(list(enumerate(rows)), "basket_id long, items array<string>")
    rules, support, _ = adaptive_mining(table, 0.003, 0.2, 1.5, 3)
    assert support == used
    assert _pairs(rules) == pytest.approx({("tea", "scones"): 2000 / copies, ("scones", "tea"): 2000 / copies})


def test_rules_are_saved_once_and_replaced_on_refresh(spark, baskets, tmp_path):
    path = str(tmp_path / "rules")
    assert len(_pairs(pipeline.ensure_rules(spark, baskets, path))) == 2
    other = spark.createDataFrame([(0, ["bread"])], "basket_id long, items array<string>")
    assert len(_pairs(pipeline.ensure_rules(spark, other, path))) == 2
    assert _pairs(pipeline.ensure_rules(spark, baskets, path, refresh=True, min_lift=500.0)) == {}


def test_half_written_rules_are_refused(spark, baskets, tmp_path):
    (tmp_path / "rules" / "_temporary").mkdir(parents=True)
    with pytest.raises(ValueError, match="incomplete"):
        pipeline.ensure_rules(spark, baskets, str(tmp_path / "rules"))


def test_refresh_that_breaks_off_leaves_the_old_rules(spark, baskets, tmp_path):
    path = tmp_path / "rules"
    before = _pairs(pipeline.ensure_rules(spark, baskets, str(path)))
    (path / "version=2" / "_temporary").mkdir(parents=True)
    assert _pairs(pipeline.ensure_rules(spark, baskets, str(path))) == before
    assert _pairs(pipeline.ensure_rules(spark, baskets, str(path), refresh=True, min_lift=500.0)) == {}
    assert {f.name for f in path.iterdir()} == {"version=1", "version=2", "version=3"}


def test_plain_table_is_read_and_then_replaced(spark, baskets, tmp_path):
    path = str(tmp_path / "rules")
    pipeline.mine_rules_with_fallback(baskets)[0].write.parquet(path)
    assert len(_pairs(pipeline.ensure_rules(spark, baskets, path))) == 2
    assert _pairs(pipeline.ensure_rules(spark, baskets, path, refresh=True, min_lift=500.0)) == {}
    assert _pairs(pipeline.ensure_rules(spark, baskets, path)) == {}


def test_comparison_finds_planted_differences(spark):
    schema = "antecedents array<string>, consequents array<string>, support double, confidence double, lift double"
    saved = spark.createDataFrame([(["a"], ["b"], .1, .5, 2.), (["b"], ["a"], .1, .4, 2.), (["c"], ["a"], .1, .4, 2.)],
                                  schema)
    now = spark.createDataFrame([(["a"], ["b"], .1, .5, 2.), (["b"], ["a"], .1, .4, 2.1)], schema)
    row = pipeline.compare_rules(saved, now).first()
    assert (row.n_saved, row.n_computed, row.n_only_saved, row.n_only_computed, row.n_metric_mismatch) == (3, 2, 1, 0, 1)
    assert not row.consistent and pipeline.compare_rules(now, now).first().consistent


def test_services_answer_from_saved_rules_without_mining(spark, small_dir, tmp_path, monkeypatch):
    path = str(tmp_path / "rules")
    pipeline.ensure_rules_job(spark, small_dir, path)
    mined = {tuple(r) for r in recommend_jobs.recommend(spark, small_dir).select("basket_id", "rank", "product").collect()}

    def refuse(*args, **kwargs):
        raise AssertionError("mined although rules were given")

    monkeypatch.setattr(Miner, "itemsets", refuse)
    saved = recommend_jobs.recommend(spark, small_dir, path).select("basket_id", "rank", "product").collect()
    assert {tuple(r) for r in saved} == mined
    assert rules_jobs.rule_requests_answers(spark, small_dir, str(tmp_path / "answers"), path).count() > 0


def test_labellings_are_stable_and_fill_every_cluster(spark):
    import numpy as np

    points = np.random.default_rng(3).normal(size=(40, 3))
    vectors = spark.createDataFrame([(f"p{i}", [float(x) for x in p]) for i, p in enumerate(points)],
                                    "product string, features array<double>")
    labels, full = best_labellings(vectors, [2, 5], range(4))
    rows = {r["product"]: r for r in labels.collect()}
    assert full == [2, 5] and len(rows) == 40
    for k in full:
        found = np.array([rows[f"p{i}"][f"k_{k}"] for i in range(40)])
        means = np.array([points[found == c].mean(axis=0) for c in range(k)])
        distances = np.linalg.norm(points[:, None] - means[None], axis=2)
        assert (distances[np.arange(40), found] <= distances.min(axis=1) * (1 + 1e-9)).all()
