"""Hand-worked cases for source reconciliation and rule lift per group. All rows are made up for the test."""

from cartlens.operators import reconcile
from cartlens.operators.rules import rule_lift_by_group


def test_missing_baskets_by_store_and_day(spark):
    path = "landing/ST5/2026-03-0{}/r.csv".format
    lines = spark.createDataFrame([(path(1), 1, 1, "a,b"), (path(2), 1, 1, "a"), (path(1), 2, 7, "c"), (path(1), 3, 8, "-,,nan"),
                                   (path(1), 4, None, "x"), (path(1), 5, 7, "c,d")],
                                  "source_file string, line_no long, basket_id long, line string")
    feed = spark.createDataFrame([(1, "ST5", "2026-03-01"), (2, "ST5", "2026-03-01"), (3, None, "2026-03-01")],
                                 "basket_id long, store_code string, day string")
    compared = reconcile.missing_baskets(feed, reconcile.exported_baskets(lines))
    got = {tuple(r) for r in reconcile.reconcile(compared).collect()}
    assert got == {("ST5", "2026-03-01", 2, 2, 1, 1), ("ST5", "2026-03-02", 0, 1, 0, 0), (None, "2026-03-01", 1, 0, 0, 1)}
    assert reconcile.unreadable_lines(lines).count() == 1


def test_lift_per_store(spark):
    baskets = spark.createDataFrame(
        [(1, "s", ["a", "b", "c"]), (2, "s", ["a", "b"]), (3, "s", ["c"]), (4, "s", ["a", "c"]),
         (5, "t", ["a", "b"]), (6, "t", ["c"]), (7, "u", ["a", "b"])], "basket_id long, store string, items array<string>")
    rules = spark.createDataFrame([(["a", "b"], ["c"]), (["a"], ["b"])], "antecedents array<string>, consequents array<string>")
    got = {(r.store, len(r.antecedents)): (r.n_baskets, r.n_both, round(r.lift, 6))
           for r in rule_lift_by_group(baskets, rules, ["store"]).collect()}
    assert got == {("s", 2): (4, 1, round(4 / 6, 6)), ("s", 1): (4, 2, round(8 / 6, 6)), ("t", 2): (2, 0, 0.0),
                   ("t", 1): (2, 1, 2.0), ("u", 1): (1, 1, 1.0)}


def test_store_lift_does_not_put_baskets_together_again(spark):
    baskets = spark.createDataFrame([(1, "s", ["a", "b"]), (2, "s", ["a"])], "basket_id long, store string, items array<string>")
    rules = spark.createDataFrame([(["a"], ["b"])], "antecedents array<string>, consequents array<string>")
    lifts = rule_lift_by_group(baskets, rules, ["store"])
    assert "keys=[basket_id" not in lifts._jdf.queryExecution().executedPlan().toString()
    assert [(r.n_baskets, r.n_both, r.lift) for r in lifts.collect()] == [(2, 1, 1.0)]
