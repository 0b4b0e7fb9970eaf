"""Recommendations by rule release, and agreement of segmentations. Segment rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators import recommend as rec
from cartlens.operators.mining import mine_rules
from cartlens.operators.segments import segment_agreement
from cartlens.plans import recommend_jobs
from cartlens.plans.common import raw_rows
from cartlens.sources.feed import clean_feed
from cartlens.sources.tables import read_table


def test_requests_are_answered_by_the_release_in_force(spark, small_dir, tmp_path, monkeypatch):
    saved = str(tmp_path / "rules")
    got = recommend_jobs.recommend_from_rule_releases(spark, small_dir, rules_path=saved)
    first = {tuple(r) for r in got.collect()}
    assert len({r[2] for r in first}) == 3

    # The middle release by hand: its own baskets, its own requests.
    since, until = (F.lit(x).cast("timestamp") for x in recommend_jobs.RULE_RELEASES[1:])
    rules = mine_rules(clean_feed(raw_rows(spark, small_dir).where(F.col("received_at") < since)))
    requests = read_table(spark, small_dir, "recommend_requests")
    due = requests.where((F.col("requested_at") >= since) & (F.col("requested_at") < until))
    columns = ["request_id", "rank", "product", "coverage", "confidence", "lift", "rule"]
    expected = {tuple(r) for r in rec.answer_requests(rec.validate_requests(due), rules).select(*columns).collect()}
    assert expected == {tuple(r) for r in got.where(F.col("released_at") == since).select(*columns).collect()}

    def no_mining(*args, **kwargs):
        raise AssertionError("mined again")

    monkeypatch.setattr(recommend_jobs, "Miner", no_mining)
    again = recommend_jobs.recommend_from_rule_releases(spark, small_dir, rules_path=saved)
    assert {tuple(r) for r in again.collect()} == first


@pytest.mark.parametrize("a,b,common,ari", [
    ({"p": 0, "q": 0, "r": 1, "s": 1, "x": 1}, {"p": 5, "q": 5, "r": 2, "s": 2, "y": 2}, 4, 1.0),
    ({"p": 0, "q": 0, "r": 1, "s": 1}, {"p": 0, "q": 1, "r": 0, "s": 1}, 4, -0.5),
    ({"p": 0, "q": 0, "r": 0}, {"p": 1, "q": 1, "r": 1}, 3, 1.0),
    ({"p": 0, "q": 0}, {"p": 1, "z": 1}, 1, None),
    ({"p": 0}, {"q": 0}, 0, None),
])
def test_agreement_of_segmentations(spark, a, b, common, ari):
    table = lambda found: spark.createDataFrame(list(found.items()), "product string, cluster int")
    rows = segment_agreement(table(a), table(b)).collect()
    assert {r["product"]: (r.segment_a, r.segment_b) for r in rows} == {p: (a.get(p), b.get(p)) for p in a | b}
    assert all(r.n_common == common and r.ari == (None if ari is None else pytest.approx(ari)) for r in rows)


def test_releases_are_mined_from_baskets_cleaned_once(spark, small_dir, monkeypatch):
    calls = []
    monkeypatch.setattr(recommend_jobs, "clean_feed", lambda *args, **kwargs: calls.append(1) or clean_feed(*args, **kwargs))
    recommend_jobs.recommend_from_rule_releases(spark, small_dir)
    assert len(calls) == 1
