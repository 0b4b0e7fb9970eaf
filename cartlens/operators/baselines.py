"""Plain recommenders that a rule-based one should beat: popular products, and products like those in the basket.

Both compare names lower-cased and suggest nothing that the basket holds. ``tests`` has basket_id and items;
a basket without a suggestion gets no row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.joins import sized_broadcast
from cartlens.functions.ranking import with_global_rank
from cartlens.operators.profile import item_counts
from cartlens.operators.recommend import hit_rate, rule_suggestions
from cartlens.operators.segments import co_occurrence

MATRIX_CELLS = 1 << 22  # similarities that one task holds as a matrix
QUERIES = 500_000  # different baskets that one task scores


def _lowered(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket_id", F.array_sort(F.array_distinct(F.transform("items", F.lower))).alias("items"))


def popular_suggestions(train: DataFrame, tests: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` products in the most training baskets that the basket lacks."""
    queries = _lowered(tests)
    # Even if the largest basket holds only best sellers, this many leave enough for it.
    longest = queries.agg(F.coalesce(F.max(F.size("items")), F.lit(0))).first()[0]
    best = item_counts(_lowered(train)).orderBy(F.col("frequency").desc(), "product").limit(longest + top_n)
    listed = best.agg(F.array_sort(F.collect_list(F.struct((-F.col("frequency")).alias("order"), "product")))["product"].alias("best"))
    return (queries.crossJoin(F.broadcast(listed))
            .select("basket_id", F.slice(F.array_except("best", "items"), 1, top_n).alias("suggested"))
            .where(F.size("suggested") > 0))


def _best_of_block(n_sold: int, width: int, top_n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score some baskets' items against a block of ``width`` products and keep each basket's ``top_n``."""

    def run(asked: pa.Table, near: pa.Table) -> pa.Table:
        query, item = (asked.column(c).to_numpy() for c in ("query", "a"))
        order = np.argsort(query)
        query, item = query[order], item[order]
        begins = np.flatnonzero(np.append(True, query[1:] != query[:-1])[:len(query)])
        ends = np.append(begins, len(query))[1:]
        a, b = near.column("a").to_numpy(), near.column("b").to_numpy()
        low = b.min(initial=n_sold) // width * width
        matrix = np.zeros((n_sold, width))
        matrix[a, b - low] = near.column("similarity").to_numpy()
        found, step = [(query[:0], item[:0], np.empty(0))], max((1 << 19) // width, 1)
        for i in range(0, len(begins), step):
            begin = begins[i:i + step]
            scores = np.add.reduceat(matrix[item[begin[0]:ends[i:i + step][-1]]], begin - begin[0], axis=0)
            scores = np.where(scores > 0, np.round(scores, 9), -np.inf)
            row = np.arange(len(begin))
            for _ in range(min(top_n, width)):
                best = scores.argmax(axis=1)
                score = scores[row, best]
                some = score > -np.inf
                found.append((query[begin][some], (low + best)[some], score[some]))
                scores[row, best] = -np.inf
        query, b, score = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query": pa.array(query, pa.int64()), "b": pa.array(b, pa.int32()), "score": pa.array(score, pa.float64())})

    return run


def similar_suggestions(train: DataFrame, tests: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` products with the largest summed cosine similarity to the basket's items.

    Equal baskets are answered once. Products never bought with any of the items are not suggested.
    A task sums the similarities of many baskets to a block of products and passes on the best only: the
    sums for all products together are thousands of times as large as the baskets.
    """
    together = co_occurrence(_lowered(train)).persist()
    alone = together.where("product_a = product_b").select(F.col("product_a").alias("name"), F.col("n_baskets").cast("double").alias("n"))
    sold = with_global_rank(alone, [F.col("name").asc()], "place", start=0).select("name", "place", "n").persist()
    n_sold = sold.count()
    side = lambda end: sized_broadcast(sold.select(F.col("name").alias(f"product_{end}"), F.col("place").alias(end), F.col("n").alias(f"n_{end}")), n_sold)
    # A product counts as infinitely unlike itself, which takes the basket's own items out of the sums.
    similarity = F.when(F.col("a") == F.col("b"), F.lit(float("-inf"))).otherwise(F.col("n_baskets") / F.sqrt(F.col("n_a") * F.col("n_b")))
    near = together.join(side("a"), "product_a").join(side("b"), "product_b").select("a", "b", similarity.alias("similarity"))

    baskets = _lowered(tests)
    queries = baskets.groupBy("items").agg(F.min("basket_id").alias("query")).persist()
    asked = (queries.where("query is not null").select("query", F.explode("items").alias("product_a")).join(side("a"), "product_a")
             .select("query", "a"))
    width = min(max(MATRIX_CELLS // max(n_sold, 1), 64), max(n_sold, 1))
    n_blocks, n_parts = -(-n_sold // width), queries.count() // QUERIES + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    asked = asked.select(F.pmod(F.hash("query"), F.lit(n_parts)).alias("part"), each(n_blocks).alias("block"), "query", "a")
    near = near.select(each(n_parts).alias("part"), F.floor(F.col("b") / width).cast("int").alias("block"), "a", "b", "similarity")
    scores = (asked.groupBy("part", "block").cogroup(near.groupBy("part", "block"))
              .applyInArrow(_best_of_block(n_sold, width, top_n), "query long, b int, score double"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "b"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= top_n).join(side("b"), "b")
    answers = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "product_b")))["product_b"].alias("suggested"))
    return baskets.join(queries.join(answers, "query"), "items").select("basket_id", "suggested")


def compare_recommenders(train: DataFrame, rules: DataFrame, tests: DataFrame, top_n: int = 5) -> DataFrame:
    """Per method ('rules', 'popular', 'similar'): its hit rate and how many different products it suggests.

    ``tests`` comes from ``hide_last_items``; nothing but ``train`` and ``rules`` shapes a suggestion.
    """
    rows = []
    for method, found in [("rules", rule_suggestions(tests, rules, top_n)), ("popular", popular_suggestions(train, tests, top_n)),
                          ("similar", similar_suggestions(train, tests, top_n))]:
        found = found.persist()
        variety = found.select(F.explode("suggested").alias("product")).agg(F.count_distinct(F.lower("product")).alias("n_suggested"))
        rows.append(hit_rate(tests, found).crossJoin(variety).select(F.lit(method).alias("method"), "*"))
    return reduce(DataFrame.unionByName, rows)
