"""Frequent sets of any length. The baskets are made up for the test."""

import itertools
import random

import pytest

from cartlens.operators import mining
from cartlens.operators.mining import Miner, frequent_itemsets


def _table(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "basket_id long, items array<string>")


def _brute_force(rows, least):
    counts = {}
    for row in rows:
        names = sorted(set(row))
        for size in range(1, len(names) + 1):
            for chosen in itertools.combinations(names, size):
                counts[chosen] = counts.get(chosen, 0) + 1
    return {chosen: n for chosen, n in counts.items() if n / len(rows) >= least}


def _found(table):
    rows = [(tuple(r.itemsets), r.freq) for r in table.collect()]
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.mark.parametrize("seed, selected", [(1, 20), (2, 20), (3, 2)])
def test_sets_of_any_length_equal_brute_force(spark, monkeypatch, seed, selected):
    monkeypatch.setattr(mining, "MAX_SELECTED", selected)
    draw = random.Random(seed)
    rows = [draw.sample("abcdefghij", draw.randint(1, 7)) for _ in range(60)] + [list("bcdfgh")] * 9 + [["a", "a", "z"], ["q"]]
    assert _found(frequent_itemsets(_table(spark, rows), 0.06, None)) == _brute_force(rows, 0.06)


def test_long_set_is_found_whole_among_other_baskets(spark):
    long_set = [f"p{i:02}" for i in range(16)]
    rows = [long_set + [f"only{i}"] for i in range(40)] + [[name] for name in long_set] + [["milk", "p03"]] * 10
    table = frequent_itemsets(_table(spark, rows), 0.5, None)
    assert table.count() == 2 ** 16 - 1
    assert table.where("n_items = 16").first().freq == 40
    assert table.where("n_items = 1 and itemsets[0] = 'p03'").first().freq == 51


def test_groups_have_their_own_long_sets(spark):
    rows = {"north": [list("abcd")] * 3 + [["a"]], "south": [list("abx")] * 2 + [list("bx")] * 2}
    table = spark.createDataFrame([(i, store, items) for store, found in rows.items() for i, items in enumerate(found)],
                                  "basket_id long, store string, items array<string>")
    got = Miner(table, group_cols=["store"]).itemsets(0.5, None).collect()
    for store, baskets in rows.items():
        assert {tuple(r.itemsets): r.freq for r in got if r.store == store} == _brute_force(baskets, 0.5)


def test_no_baskets_no_sets(spark):
    assert frequent_itemsets(_table(spark, []), 0.1, None).count() == 0


def test_only_sets_with_frequent_parts_are_counted(spark, monkeypatch):
    counted = set()
    frequent = Miner._frequent

    def watched(self, counts, min_support):
        if "itemset" in counts.columns:
            counted.update(tuple(r.itemset) for r in counts.collect())
        return frequent(self, counts, min_support)

    monkeypatch.setattr(Miner, "_frequent", watched)
    # "b" and "c" meet only once, "a" meets both often; "d", "e" and "f" are often together.
    sold = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["d", "e", "f"], ["d", "e", "f"]]
    baskets = spark.createDataFrame(list(enumerate(sold)), "basket_id long, items array<string>")
    found = {tuple(r.itemsets) for r in Miner(baskets).itemsets(0.4, 3).collect()}
    assert {s for s in found if len(s) == 3} == {s for s in counted if len(s) == 3} == {("d", "e", "f")}
