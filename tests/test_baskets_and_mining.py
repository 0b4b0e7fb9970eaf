"""Cleaning, mining and rule generation on small hand-built baskets."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cartlens.functions.cleaning import with_clean_items
from cartlens.functions.numeric import round_half_even
from cartlens.operators.mining import Miner, association_rules, frequent_itemsets, rule_metrics, weighted_baskets
from cartlens.sources.feed import clean_feed


def _baskets(spark, lists):
    return spark.createDataFrame([(i, items) for i, items in enumerate(lists)], "basket_id long, items array<string>")


def test_cleaning_drops_nulls_placeholders_and_case_repeats(spark):
    rows = spark.createDataFrame([
        (0, ["kelp", None, "figs"]),
        (1, [None, "oats"]),
        (2, [" jam", "tea ", "jam", "tea"]),
        (3, ["-", "jam", None, "oats"]),
        (4, [None, None, None]),
        (5, ["Milk", " milk", "-", "N/A"]),
        (6, ["\tOat Milk ", "OAT MILK", "nan", "NaN", "None", ""]),
        (7, None),
        (8, []),
    ], "basket_id long, cells array<string>")
    got = {r.basket_id: r.items for r in with_clean_items(rows).collect()}
    assert got[0] == ["kelp", "figs"]
    assert got[1] == ["oats"]
    assert got[2] == ["jam", "tea"]
    assert got[3] == ["jam", "oats"]
    assert got[4] == [] and got[7] == [] and got[8] == []
    assert got[5] == ["Milk"]
    assert got[6] == ["Oat Milk"]


def test_clean_feed_merges_copies_and_drops_empty_baskets(spark):
    ts = "2026-01-01 00:00:00"
    rows = spark.createDataFrame([
        (1, "ST1", ts, ts, ["a", "b"]), (1, "ST1", ts, ts, ["a", "b"]), (2, None, ts, ts, [None, "-"]),
        (3, None, ts, ts, ["x"])], "basket_id long, store_code string, checkout_at string, received_at string, cells array<string>")
    rows = rows.withColumn("checkout_at", F.col("checkout_at").cast("timestamp")) \
        .withColumn("received_at", F.col("received_at").cast("timestamp"))
    got = sorted((r.basket_id, r.items, r.n_items) for r in clean_feed(rows).collect())
    assert got == [(1, ["a", "b"], 2), (3, ["x"], 1)]


MINING = [["kiwi", "leek", "mint"]] * 6 + [["kiwi", "leek"]] * 3 + [["yam"]] * 9


def test_itemsets_at_half_support(spark):
    got = {tuple(r.itemsets): r.support for r in frequent_itemsets(_baskets(spark, MINING), 0.5, 2).collect()}
    assert got == {("kiwi",): 0.5, ("leek",): 0.5, ("yam",): 0.5, ("kiwi", "leek"): 0.5}


def test_rules_at_lower_support(spark):
    b = _baskets(spark, MINING)
    miner = Miner(b)
    sets = miner.itemsets(0.3, 2)
    assert sets.count() == 7
    rules = {(tuple(r.antecedents), tuple(r.consequents)): r for r in association_rules(sets, 0.5, 1.0).collect()}
    assert len(rules) == 6
    assert all(r.lift == pytest.approx(2.0) for r in rules.values())
    assert rules[(("leek",), ("mint",))].confidence == pytest.approx(2 / 3)
    assert rules[(("kiwi",), ("mint",))].confidence == pytest.approx(2 / 3)
    assert rules[(("leek",), ("kiwi",))].confidence == pytest.approx(1.0)
    sets3 = miner.itemsets(0.3, 3)
    assert sets3.count() == 8
    rules3 = association_rules(sets3, 0.5, 1.0).collect()
    assert len(rules3) == 12
    assert sum(1 for r in rules3 if len(r.consequents) == 2) == 3


def test_conviction_is_infinite_at_full_confidence(spark):
    rules = rule_metrics(association_rules(Miner(_baskets(spark, MINING)).itemsets(0.3, 2), 0.5, 1.0))
    r = rules.where("antecedents = array('leek') AND consequents = array('kiwi')").first()
    assert r.conviction == float("inf") and r.certainty == pytest.approx(1.0)


def _brute_force(lists, min_support, max_len):
    n = len(lists)
    counts = {}
    for items in lists:
        s = sorted(set(items))
        for k in range(1, (max_len or len(s)) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: f for c, f in counts.items() if f / n >= min_support}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_miner_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    names = ["a", "b", "c", "d", "e", "f", "Ä", "a b"]
    lists = [rnd.sample(names, rnd.randint(1, 7)) for _ in range(120)]
    for max_len in (3, None):
        got = {tuple(r.itemsets): r.freq for r in frequent_itemsets(_baskets(spark, lists), 0.05, max_len).collect()}
        assert got == _brute_force(lists, 0.05, max_len)


def test_grouped_mining_equals_separate_mining(spark):
    rnd = random.Random(7)
    names = list("abcdef")
    rows = [(i, "s1" if i % 3 else "s2", rnd.sample(names, rnd.randint(1, 4))) for i in range(150)]
    df = spark.createDataFrame(rows, "basket_id long, store string, items array<string>")
    grouped = Miner(df, group_cols=["store"]).itemsets(0.1, 3)
    for store in ("s1", "s2"):
        part = {tuple(r.itemsets): r.freq for r in grouped.where(F.col("store") == store).collect()}
        alone = {tuple(r.itemsets): r.freq
                 for r in frequent_itemsets(df.where(F.col("store") == store).drop("store"), 0.1, 3).collect()}
        assert part == alone


def test_weighted_rows_give_the_same_itemsets(spark):
    b = _baskets(spark, MINING)
    weighted = Miner(weighted_baskets(b), weight_col="weight").itemsets(0.3, 3)
    plain = Miner(b).itemsets(0.3, 3)
    assert sorted(map(tuple, weighted.select("itemsets", "freq").collect())) == \
        sorted(map(tuple, plain.select("itemsets", "freq").collect()))


def test_round_half_even_on_binary_value(spark):
    row = spark.range(1).select(round_half_even(F.lit(0.0625), 3).alias("a"),
                                round_half_even(F.lit(2.5), 0).alias("b")).first()
    assert row.a == 0.062 and row.b == 2.0


def test_rounding_equals_python(spark):
    rnd = random.Random(4)
    values = [2.675, 0.2375, 0.0625, 1.005, 2.5, 0.0, -2.675] + [rnd.randint(1, 999) / rnd.randint(1, 999) for _ in range(300)] \
        + [rnd.randint(0, 9999) / 10000 + 0.00005 for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (2, 3, 4):
        got = df.select("x", round_half_even(F.col("x"), places).alias("r")).collect()
        assert [r.r for r in got] == [round(r.x, places) for r in got]


def test_clean_feed_lays_baskets_out_once(spark, tmp_path):
    # made-up messages in many files: a step on basket_id needs no further exchange
    (spark.range(400).selectExpr("id basket_id", "'ST1' store_code", "timestamp'2026-01-01' checkout_at",
                                 "timestamp'2026-01-01' received_at", "array('a', cast(id % 7 as string)) cells")
     .repartition(40).write.parquet(str(tmp_path / "rows")))
    baskets = clean_feed(spark.read.parquet(str(tmp_path / "rows")))
    count = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert count(baskets.groupBy("basket_id").agg(F.max("n_items"))) == count(baskets)


def test_pairs_are_counted_in_one_pass(spark):
    from cartlens.operators.segments import co_occurrence

    baskets = spark.createDataFrame([(1, ["b", "a"]), (2, ["a", "b", "c"]), (3, ["a"])], "basket_id long, items array<string>")
    pairs = co_occurrence(baskets)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in pairs.collect()} == {("a", "a", 3), ("b", "b", 2), ("c", "c", 1), ("a", "b", 2), ("b", "a", 2),
                                                   ("a", "c", 1), ("c", "a", 1), ("b", "c", 1), ("c", "b", 1)}
