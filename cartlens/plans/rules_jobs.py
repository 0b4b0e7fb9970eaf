"""Mining and rule-exploration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import rules as R
from cartlens.operators.mining import (RULE_COLUMNS, Miner, adaptive_mining as _adaptive, association_rules,
                                       frequent_itemsets as _itemsets, rule_metrics as _metrics)
from cartlens.operators.quality import utc_month
from cartlens.plans.common import (BASKETS_CTE, DEFAULT_RULES_WITH, MAX_LEN, MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT,
                                   RULE_METRICS_CTE, baskets, default_rule_metrics, default_rules, itemsets_cte,
                                   mined, rules_cte, service_rules)
from cartlens.sources.feed import WHITE_SPACE_SQL_CLASS
from cartlens.sources.tables import read_table


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                      max_len: int = MAX_LEN) -> DataFrame:
    """Sets of up to ``max_len`` products with at least ``min_support``."""
    return mined(spark, data_dir, min_support, max_len)[0].select("itemsets", "n_items", "freq", "support")


def frequent_itemsets_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets of any length at support 0.001 (levels checkpointed)."""
    return _itemsets(baskets(spark, data_dir), min_support=0.001, max_len=None)


def association_rules_job(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                          min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT,
                          max_len: int = MAX_LEN) -> DataFrame:
    """Rules that reach all three thresholds, from sets of up to ``max_len`` products."""
    return mined(spark, data_dir, min_support, max_len, min_confidence, min_lift)[1].select(*RULE_COLUMNS)


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_rule_metrics(spark, data_dir)


def adaptive_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules at 0.003, else at 0.002, 0.001 or 0.0005: the first support giving a rule."""
    rules, _, _ = _adaptive(baskets(spark, data_dir), MIN_SUPPORT, MIN_CONFIDENCE, MIN_LIFT, MAX_LEN)
    return rules.select(*RULE_COLUMNS, "support_used")


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_itemsets(mined(spark, data_dir)[0], 10)


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_rules(default_rules(spark, data_dir), 20).select(
        "rank", "antecedents", "consequents", "support", "confidence", "lift")


def top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_combinations(default_rules(spark, data_dir), 10)


def scale_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.scale_rule_metrics(R.top_rules(default_rules(spark, data_dir), 20))


def rule_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_products(default_rules(spark, data_dir))


def search_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules mentioning 'cream' on either side."""
    return R.search_rules(default_rules(spark, data_dir), "cream").select(*RULE_COLUMNS)


def threshold_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with confidence >= 0.3 and lift >= 2.0."""
    return R.threshold_rules(default_rules(spark, data_dir), 0.3, 2.0).select(*RULE_COLUMNS)


def explore_rules(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Explorer call: 'milk', confidence >= 0.2, lift >= 2.0, by confidence, first 50."""
    out = R.explore_rules(service_rules(spark, data_dir, rules_path)[0], product="milk", min_confidence=0.2,
                          min_lift=2.0, sort_by="confidence", ascending=False, limit=50)
    return out.select("rank", "antecedents", "consequents", "support", "confidence", "lift")


def rule_requests_answers(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          rules_path: str | None = None) -> DataFrame:
    """Answer every logged explorer request; answers are written keyed by request_id, rank."""
    from cartlens.session import new_work_path
    from cartlens.sources.results import read_table_at, write_table

    rules, n = service_rules(spark, data_dir, rules_path)
    answers = R.answer_rule_requests(read_table(spark, data_dir, "rule_requests"), rules, n)
    out_path = out_path or new_work_path(spark, "rule_answers")
    write_table(answers, out_path)
    return read_table_at(spark, out_path)


def store_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: rules at support 0.01, confidence 0.2, lift 1.5, pairs only.

    All stores are mined in one plan keyed by store_code; each store's own
    basket count sets its support threshold.
    """
    b = baskets(spark, data_dir).where(F.col("store_code").isNotNull())
    miner = Miner(b, group_cols=["store_code"])
    itemsets = miner._keep(miner.itemsets(0.01, 2))
    rules = association_rules(itemsets, 0.2, 1.5, itemsets.count(), ["store_code"])
    return rules.select("store_code", "antecedents", "consequents", "support", "confidence", "lift")


def rule_lift_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of every default rule per store and checkout month; baskets without a store are left out."""
    grouped = (baskets(spark, data_dir).where("store_code is not null")
               .withColumn("month", utc_month("checkout_at")))
    return R.rule_lift_by_group(grouped, default_rules(spark, data_dir), ["store_code", "month"])


def monthly_rule_drift(spark: SparkSession, data_dir: str, first: str = "2026-01",
                       last: str = "2026-12") -> DataFrame:
    """Rules found in only one of two checkout months (mined per month in one plan)."""
    b = baskets(spark, data_dir).withColumn("month", utc_month("checkout_at")).where(
        F.col("month").isin(first, last))
    miner = Miner(b, group_cols=["month"])
    itemsets = miner._keep(miner.itemsets(MIN_SUPPORT, MAX_LEN))
    rules = association_rules(itemsets, MIN_CONFIDENCE, MIN_LIFT, itemsets.count(), ["month"])
    per_rule = rules.groupBy("antecedents", "consequents").agg(
        F.count(F.lit(1)).alias("n_months"), F.first("month").alias("month"), F.first("lift").alias("lift"))
    return per_rule.where(F.col("n_months") == 1).select("antecedents", "consequents", "month", "lift")


GRID_SUPPORTS = [0.003, 0.002, 0.001, 0.0005]
GRID_CONFIDENCES = [0.1, 0.2, 0.3]
GRID_LIFTS = [1.0, 1.5, 2.0]


def rule_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each choice of mining thresholds yields, to choose those for new data."""
    itemsets, rules, _ = mined(spark, data_dir, min(GRID_SUPPORTS), MAX_LEN, min(GRID_CONFIDENCES), min(GRID_LIFTS))
    return R.rule_threshold_grid(itemsets, rules, GRID_SUPPORTS, GRID_CONFIDENCES, GRID_LIFTS)


# The same results stated in DuckDB SQL (input tables registered as views), for the tests.
FREQUENT_ITEMSETS_SQL = f"{DEFAULT_RULES_WITH} SELECT itemsets, n_items, freq, support FROM itemsets"

ASSOCIATION_RULES_SQL = f"{DEFAULT_RULES_WITH} SELECT * FROM rules"

RULE_METRICS_SQL = f"{DEFAULT_RULES_WITH}, {RULE_METRICS_CTE} SELECT * FROM metrics"

TOP_ITEMSETS_SQL = f"""{DEFAULT_RULES_WITH}
SELECT (row_number() OVER (ORDER BY support DESC, itemsets))::INTEGER AS rank, itemsets, freq, support
FROM itemsets ORDER BY support DESC, itemsets LIMIT 10"""

TOP_RULES_SQL = f"""{DEFAULT_RULES_WITH}
SELECT (row_number() OVER (ORDER BY lift DESC, antecedents, consequents))::INTEGER AS rank,
       antecedents, consequents, support, confidence, lift
FROM rules ORDER BY lift DESC, antecedents, consequents LIMIT 20"""

TOP_COMBINATIONS_SQL = f"""{DEFAULT_RULES_WITH}
SELECT (row_number() OVER (ORDER BY lift DESC, antecedents, consequents))::INTEGER AS rank,
       antecedents, consequents, printf('%.4f', support::DOUBLE)::DOUBLE AS support,
       printf('%.4f', confidence::DOUBLE)::DOUBLE AS confidence, printf('%.2f', lift::DOUBLE)::DOUBLE AS lift
FROM rules ORDER BY lift DESC, antecedents, consequents LIMIT 10"""

SCALE_RULE_METRICS_SQL = f"""{DEFAULT_RULES_WITH},
top AS (SELECT (row_number() OVER (ORDER BY lift DESC, antecedents, consequents))::INTEGER AS rank, support,
               confidence, lift FROM rules ORDER BY lift DESC, antecedents, consequents LIMIT 20)
SELECT rank, support / max(support) OVER () AS support_scaled, confidence / max(confidence) OVER () AS confidence_scaled,
       CASE WHEN max(lift) OVER () > min(lift) OVER ()
            THEN (lift - min(lift) OVER ()) / (max(lift) OVER () - min(lift) OVER ()) ELSE 0.5 END AS lift_scaled
FROM top"""

RULE_PRODUCTS_SQL = f"""{DEFAULT_RULES_WITH}
SELECT DISTINCT unnest(list_concat(antecedents, consequents)) AS product FROM rules"""

SEARCH_RULES_SQL = f"""{DEFAULT_RULES_WITH}
SELECT * FROM rules
WHERE len(list_filter(list_concat(antecedents, consequents), lambda x: contains(lower(x), 'cream'))) > 0"""

THRESHOLD_RULES_SQL = f"{DEFAULT_RULES_WITH} SELECT * FROM rules WHERE confidence >= 0.3 AND lift >= 2.0"

EXPLORE_RULES_SQL = f"""{DEFAULT_RULES_WITH}
SELECT (row_number() OVER (ORDER BY confidence DESC, antecedents, consequents))::INTEGER AS rank,
       antecedents, consequents, support, confidence, lift
FROM rules
WHERE len(list_filter(list_concat(antecedents, consequents), lambda x: contains(lower(x), 'milk'))) > 0
  AND confidence >= 0.2 AND lift >= 2.0
ORDER BY confidence DESC, antecedents, consequents LIMIT 50"""

STORE_ASSOCIATION_RULES_SQL = f"""WITH {BASKETS_CTE},
b AS (SELECT basket_id, store_code, list_sort(list_distinct(items)) AS items FROM baskets WHERE store_code IS NOT NULL),
n AS (SELECT store_code, count(*)::DOUBLE AS n FROM b GROUP BY store_code),
occ AS (SELECT basket_id, store_code, unnest(items) AS item FROM b),
cand AS (
  SELECT store_code, [item] AS itemsets, count(*) AS freq FROM occ GROUP BY store_code, item
  UNION ALL
  SELECT x.store_code, [x.item, y.item], count(*) FROM occ x
    JOIN occ y ON x.basket_id = y.basket_id AND x.item < y.item GROUP BY x.store_code, x.item, y.item),
sets AS (SELECT cand.*, n.n FROM cand JOIN n USING (store_code) WHERE freq / n.n >= 0.01),
splits AS (SELECT store_code, freq AS f_s, n, [itemsets[1]] AS antecedents, [itemsets[2]] AS consequents
           FROM sets WHERE len(itemsets) = 2
           UNION ALL
           SELECT store_code, freq, n, [itemsets[2]], [itemsets[1]] FROM sets WHERE len(itemsets) = 2)
SELECT p.store_code, p.antecedents, p.consequents, p.f_s / p.n AS support, p.f_s::DOUBLE / a.freq AS confidence,
       (p.f_s::DOUBLE * p.n) / (a.freq::DOUBLE * c.freq::DOUBLE) AS lift
FROM splits p JOIN sets a ON a.store_code = p.store_code AND a.itemsets = p.antecedents
JOIN sets c ON c.store_code = p.store_code AND c.itemsets = p.consequents
WHERE p.f_s::DOUBLE / a.freq >= 0.2 AND (p.f_s::DOUBLE * p.n) / (a.freq::DOUBLE * c.freq::DOUBLE) >= 1.5"""

RULE_REQUESTS_ANSWERS_SQL = f"""{DEFAULT_RULES_WITH}, {RULE_METRICS_CTE},
req AS (SELECT request_id,
               nullif(lower(regexp_replace(coalesce(product, ''),
                      '^{WHITE_SPACE_SQL_CLASS}+|{WHITE_SPACE_SQL_CLASS}+$', '', 'g')), '') AS needle,
               coalesce(min_confidence, 0.0) AS min_c, coalesce(min_lift, 0.0) AS min_l,
               coalesce(sort_by, 'lift') AS sort_key,
               least(greatest(coalesce(row_limit, 50), 1), 500) AS lim FROM rule_requests),
hits AS (
  SELECT req.request_id, req.lim, m.*,
         CASE req.sort_key WHEN 'support' THEN m.support WHEN 'confidence' THEN m.confidence
              WHEN 'antecedent_support' THEN m.antecedent_support WHEN 'consequent_support' THEN m.consequent_support
              WHEN 'leverage' THEN m.leverage WHEN 'conviction' THEN m.conviction
              WHEN 'zhangs_metric' THEN m.zhangs_metric WHEN 'jaccard' THEN m.jaccard
              WHEN 'certainty' THEN m.certainty WHEN 'kulczynski' THEN m.kulczynski ELSE m.lift END AS sort_value
  FROM req JOIN metrics m
    ON (req.needle IS NULL
        OR len(list_filter(list_concat(m.antecedents, m.consequents), lambda x: contains(lower(x), req.needle))) > 0)
   AND (req.min_c <= 0 OR m.confidence >= req.min_c) AND (req.min_l <= 0 OR m.lift >= req.min_l)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sort_value DESC, antecedents, consequents)
                  AS rank FROM hits)
SELECT request_id, rank::INTEGER AS rank, antecedents, consequents,
       printf('%.4f', support::DOUBLE)::DOUBLE AS support, printf('%.4f', confidence::DOUBLE)::DOUBLE AS confidence,
       printf('%.2f', lift::DOUBLE)::DOUBLE AS lift
FROM ranked WHERE rank <= lim"""

RULE_THRESHOLD_GRID_SQL = f"""WITH {BASKETS_CTE}, {itemsets_cte(min(GRID_SUPPORTS))},
{rules_cte(min(GRID_CONFIDENCES), min(GRID_LIFTS))},
grid AS (SELECT s::DOUBLE AS min_support, c::DOUBLE AS min_confidence, l::DOUBLE AS min_lift
         FROM (SELECT unnest({GRID_SUPPORTS}) AS s), (SELECT unnest({GRID_CONFIDENCES}) AS c),
              (SELECT unnest({GRID_LIFTS}) AS l)),
sides AS (SELECT support, confidence, lift, unnest(list_concat(antecedents, consequents)) AS product FROM rules)
SELECT *, (SELECT count(*) FROM itemsets WHERE support >= min_support) AS n_itemsets,
  (SELECT count(*) FROM rules WHERE support >= min_support AND confidence >= min_confidence AND lift >= min_lift) AS n_rules,
  (SELECT count(DISTINCT product) FROM sides
   WHERE support >= min_support AND confidence >= min_confidence AND lift >= min_lift) AS n_products,
  (SELECT max(lift) FROM rules
   WHERE support >= min_support AND confidence >= min_confidence AND lift >= min_lift) AS top_lift
FROM grid"""
