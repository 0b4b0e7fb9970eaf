"""Merged basket sources and plain recommenders, against hand-worked and brute-force results. All rows are made up for the test."""

import math
import random
from collections import Counter

from cartlens.operators import baselines
from cartlens.operators.recommend import hide_last_items
from cartlens.operators.reconcile import merge_sources


def test_sources_fill_each_others_gaps(spark):
    feed = spark.createDataFrame([(1, None, "2026-01-01", ["tea", "milk"]), (2, "s2", "2026-01-01", ["rice"]), (3, "s1", "2026-01-02", ["oil"])],
                                 "basket_id long, store_code string, day string, items array<string>")
    lines = spark.createDataFrame([
        ("x/s1/2026-01-03/a.csv", 1, 1, "tea"), ("x/s1/2026-01-01/b.csv", 9, 1, "milk,tea"), ("x/s1/2026-01-01/b.csv", 2, 1, "n/a,-"),
        ("x/s9/2026-01-01/a.csv", 1, 2, "rice,beans"), ("x/s3/2026-01-05/a.csv", 7, 4, "jam"), ("x/s3/2026-01-05/a.csv", 3, 4, '"salt, fine",jam'),
        ("x/s3/2026-01-05/a.csv", 4, None, "lost"), ("x/s3/2026-01-05/a.csv", 5, 5, "")],
        "source_file string, line_no long, basket_id long, line string")
    columns = ["basket_id", "store_code", "day", "items", "n_items", "source", "items_differ"]
    got = [tuple(r) for r in merge_sources(feed, lines).select(*columns).orderBy("basket_id").collect()]
    assert got == [(1, "s1", "2026-01-01", ["tea", "milk"], 2, "both", False), (2, "s2", "2026-01-01", ["rice"], 1, "both", True),
                   (3, "s1", "2026-01-02", ["oil"], 1, "feed", None), (4, "s3", "2026-01-05", ["salt, fine", "jam"], 2, "exports", None)]


def test_plain_recommenders_equal_brute_force(spark):
    draw = random.Random(4)
    train, later = ([draw.sample("aBcdefgh", draw.randint(2, 4)) for _ in range(n)] for n in (80, 40))
    later += [["never", "sold"], ["A", "b", "C", "d", "e", "f", "g", "h"]]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "basket_id long, items array<string>")
    rules = spark.createDataFrame([], "antecedents array<string>, consequents array<string>, confidence double, lift double")
    rows = {r.method: r for r in baselines.compare_recommenders(table(train), rules, hide_last_items(table(later)), 3).collect()}

    sets = [{x.lower() for x in row} for row in train]
    alone = Counter(x for row in sets for x in row)
    both = Counter((x, y) for row in sets for x in row for y in row if x != y)
    found = {"popular": [], "similar": []}
    for row in later:
        query = {x.lower() for x in row[:-1]}
        found["popular"].append(sorted(set(alone) - query, key=lambda p: (-alone[p], p))[:3])
        score = {p: round(sum(both[i, p] / math.sqrt(alone[i] * alone[p]) for i in query if both[i, p]), 9) for p in set(alone) - query}
        found["similar"].append(sorted((p for p in score if score[p]), key=lambda p: (-score[p], p))[:3])
    for method, answers in found.items():
        hits = sum(row[-1].lower() in answer for row, answer in zip(later, answers))
        assert tuple(rows[method])[1:] == (42, sum(map(bool, answers)), hits, hits / 42, len({p for a in answers for p in a}))
    assert tuple(rows["rules"])[1:] == (42, 0, 0, 0.0, 0)


def test_similar_products_are_scored_block_by_block(spark, monkeypatch):
    draw = random.Random(6)
    names = [f"p{i:03}" for i in range(150)]
    table = lambda n: spark.createDataFrame([(i, draw.sample(names, 4)) for i in range(n)], "basket_id long, items array<string>")
    train, tests = table(300).cache(), table(60).cache()
    answers = lambda: {r.basket_id: r.suggested for r in baselines.similar_suggestions(train, tests, 3).collect()}
    whole, blocks, score = answers(), [], baselines._best_of_block
    monkeypatch.setattr(baselines, "_best_of_block", lambda n, width, top_n: blocks.append(width) or score(n, width, top_n))
    monkeypatch.setattr(baselines, "MATRIX_CELLS", 150 * 64)
    monkeypatch.setattr(baselines, "QUERIES", 25)
    assert answers() == whole and len(whole) == 60
    assert blocks == [64]
