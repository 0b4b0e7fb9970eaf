"""Recommendation jobs: whole tables of baskets and logged service requests.

Each job takes the path of a saved rule table, or mines the rules first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import recommend as rec
from cartlens.operators.baselines import compare_recommenders
from cartlens.operators.mining import Miner, association_rules
from cartlens.plans.common import (DEFAULT_RULES_WITH, MAX_LEN, MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT, baskets, raw_rows,
                                   service_rules)
from cartlens.session import new_work_path
from cartlens.sources.feed import clean_feed
from cartlens.sources.results import read_table_at, write_table
from cartlens.sources.tables import read_table
from cartlens.sources.versions import current_version, save_version

HOLDOUT_CUTOFF = "2026-11-01 00:00:00Z"  # evaluations learn from earlier baskets and test on later ones


def match_rules(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Every (basket, rule) sharing a lower-cased product, with coverage."""
    rules, n = service_rules(spark, data_dir, rules_path)
    return rec.match_rules(baskets(spark, data_dir), rules, n).select(
        "basket_id", "antecedents", "consequents", "coverage", "confidence", "lift")


def recommend(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Top five suggestions for every cleaned basket."""
    rules, n = service_rules(spark, data_dir, rules_path)
    return rec.recommend(baskets(spark, data_dir), rules, 5, n_rules=n)


def recommend_for_top_antecedent(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    return rec.recommend_for_top_antecedent(service_rules(spark, data_dir, rules_path)[0], 5)


def recommend_for_requests(spark: SparkSession, data_dir: str, out_path: str | None = None,
                           rules_path: str | None = None) -> DataFrame:
    """Answer each logged recommendation request once; rejected requests are recorded.

    Writes ``<out>/answers`` keyed by request_id and rank, and
    ``<out>/rejected`` with the reason for each rejected request.
    """
    rules, n = service_rules(spark, data_dir, rules_path)
    valid = rec.validate_requests(read_table(spark, data_dir, "recommend_requests")).persist()
    out_path = out_path or new_work_path(spark, "recommend_answers")
    write_table(valid.where(F.col("rejected_reason").isNotNull())
                .select("request_id", "requested_at", "rejected_reason"), f"{out_path}/rejected")
    write_table(rec.answer_requests(valid, rules, n), f"{out_path}/answers")
    valid.unpersist()
    return read_table_at(spark, f"{out_path}/answers")


RULE_RELEASES = ("2026-04-01 00:00:00Z", "2026-07-01 00:00:00Z", "2026-10-01 00:00:00Z")


def released_rules(received: DataFrame, instant: str, rules_path: str) -> DataFrame:
    """The rule release of ``instant``: mined from the baskets received before it, and saved on first use.

    ``received`` holds the cleaned baskets with their ``received_at``. A saved release is read as it is.
    One whose writing was broken off is mined again.
    """
    path = f"{rules_path}/release={instant[:10]}"
    saved = current_version(received.sparkSession, path)
    if saved is None:
        miner = Miner(received.where(F.col("received_at") < F.lit(instant).cast("timestamp")))
        itemsets = miner._keep(miner.itemsets(MIN_SUPPORT, MAX_LEN))
        saved = save_version(association_rules(itemsets, MIN_CONFIDENCE, MIN_LIFT, itemsets.count()), path)
        miner.release()
    return read_table_at(received.sparkSession, saved)


def recommend_from_rule_releases(spark: SparkSession, data_dir: str, releases: tuple[str, ...] = RULE_RELEASES,
                                 out_path: str | None = None, rules_path: str | None = None) -> DataFrame:
    """Answer each logged request by the rule release in force when it arrived.

    ``releases`` are instants in ascending order, one a day at most; requests before the first
    get no answer. Pass the ``rules_path`` of an earlier run to answer from its saved releases.
    Writes ``<out>/answers`` keyed by request_id and rank, and ``<out>/rejected``.
    """
    out_path = out_path or new_work_path(spark, "release_answers")
    rules_path = rules_path or f"{out_path}/rules"
    valid = rec.validate_requests(read_table(spark, data_dir, "recommend_requests")).persist()
    write_table(valid.where(F.col("rejected_reason").isNotNull())
                .select("request_id", "requested_at", "rejected_reason"), f"{out_path}/rejected")
    # Cached on first use: every release that is not saved yet is mined from the same cleaned baskets.
    last = F.lit(releases[-1]).cast("timestamp")
    received = clean_feed(raw_rows(spark, data_dir).where(F.col("received_at") < last), extra=("received_at",)).persist()
    answers = []
    for instant, following in zip(releases, [*releases[1:], None]):
        start = F.lit(instant).cast("timestamp")
        due = valid.where(F.col("requested_at") >= start)
        if following:
            due = due.where(F.col("requested_at") < F.lit(following).cast("timestamp"))
        answers.append(rec.answer_requests(due, released_rules(received, instant, rules_path))
                       .withColumn("released_at", start))
    write_table(reduce(DataFrame.unionByName, answers)
                .select("request_id", "rank", "released_at", "product", "coverage", "confidence", "lift", "rule"),
                f"{out_path}/answers")
    valid.unpersist()
    received.unpersist()
    return read_table_at(spark, f"{out_path}/answers")


def _holdout(spark: SparkSession, data_dir: str, cutoff: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Baskets before ``cutoff``, the rules mined from them, and the later baskets of two or more items."""
    b = baskets(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp")
    train = b.where(F.col("checkout_at") < cut)
    miner = Miner(train)
    itemsets = miner._keep(miner.itemsets(MIN_SUPPORT, MAX_LEN))
    # Rules are saved and read again: planning their many later joins on top of the mining plan takes minutes.
    saved = new_work_path(spark, "holdout_rules")
    write_table(association_rules(itemsets, MIN_CONFIDENCE, MIN_LIFT, itemsets.count()), saved)
    rules = read_table_at(spark, saved)
    return train, rules, b.where((F.col("checkout_at") >= cut) & (F.size("items") >= 2))


def recommendation_holdout_eval(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Mine on baskets before ``cutoff``; hide the last item of later baskets; count top-5 hits."""
    _, rules, later = _holdout(spark, data_dir, cutoff)
    return rec.holdout_hit_rate(rules, later, 5)


def recommender_comparison(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Do the rules suggest better than popular or similar products? Hit rates on the baskets since ``cutoff``."""
    train, rules, later = _holdout(spark, data_dir, cutoff)
    return compare_recommenders(train, rules, rec.hide_last_items(later).persist(), 5)


# The same results stated in DuckDB SQL (input tables registered as views), for the tests.
_MATCH_WITH = f"""{DEFAULT_RULES_WITH},
lb AS (SELECT basket_id, list_sort(list_distinct(list_transform(items, lambda x: lower(x)))) AS b_set FROM baskets),
lr AS (SELECT *, list_sort(list_distinct(list_transform(antecedents, lambda x: lower(x)))) AS a_set,
              list_sort(list_distinct(list_transform(consequents, lambda x: lower(x)))) AS c_set FROM rules),
m AS (SELECT lb.basket_id, lr.antecedents, lr.consequents,
             len(list_intersect(lb.b_set, lr.a_set)) / len(lr.a_set) AS coverage, lr.confidence, lr.lift,
             lb.b_set, lr.a_set, lr.c_set
      FROM lb JOIN lr ON len(list_intersect(lb.b_set, lr.a_set)) > 0)"""

MATCH_RULES_SQL = f"{_MATCH_WITH} SELECT basket_id, antecedents, consequents, coverage, confidence, lift FROM m"

RECOMMEND_SQL = f"""{_MATCH_WITH},
o AS (SELECT basket_id, coverage, confidence, lift, a_set, c_set, antecedents, consequents,
             unnest(list_filter(c_set, lambda x: NOT list_contains(b_set, x))) AS product FROM m),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY basket_id, product ORDER BY coverage DESC,
                                 lift DESC, confidence DESC, a_set, c_set, antecedents, consequents) AS r FROM o)
         WHERE r = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY coverage DESC, lift DESC, confidence DESC,
                                        a_set, c_set, product) AS rank FROM best)
SELECT basket_id, rank::INTEGER AS rank, product, coverage, printf('%.3f', confidence::DOUBLE)::DOUBLE AS confidence,
       printf('%.2f', lift::DOUBLE)::DOUBLE AS lift, array_to_string(a_set, ', ') AS rule
FROM ranked WHERE rank <= 5"""
