"""Inputs shared by the jobs, with the parameters the jobs use by default."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.mining import Miner, association_rules, rule_metrics
from cartlens.sources.feed import CLEAN_BASKETS_SQL, clean_feed
from cartlens.sources.results import read_rules
from cartlens.sources.tables import read_table

# Default mining thresholds of the analysis (support, confidence, lift, set size).
MIN_SUPPORT = 0.003
MIN_CONFIDENCE = 0.2
MIN_LIFT = 1.5
MAX_LEN = 3


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_rows")


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned basket table of the till feed (see ``clean_feed``), cached.

    Most jobs read it more than once (counts plus mining, or several
    aggregates), so it is materialised once per session and reused.
    """
    return clean_feed(raw_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def mined(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, max_len: int = MAX_LEN,
          min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT):
    """``(itemsets, rules, n_rules)`` over the cleaned baskets; both are cached."""
    miner = Miner(baskets(spark, data_dir))
    itemsets = miner._keep(miner.itemsets(min_support, max_len))
    rules = miner._keep(association_rules(itemsets, min_confidence, min_lift, itemsets.count()))
    return itemsets, rules, rules.count()


def default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return mined(spark, data_dir)[1]


def default_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_metrics(default_rules(spark, data_dir))


def service_rules(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> tuple[DataFrame, int]:
    """``(rules, n_rules)`` with all metrics, for jobs that answer from rules.

    With ``rules_path`` the table saved there (see ``ensure_rules``) is read and nothing
    is mined; without it the rules are mined at the default thresholds.
    """
    if rules_path is None:
        _, rules, n_rules = mined(spark, data_dir)
        return rule_metrics(rules), n_rules
    rules = read_rules(spark, rules_path).persist()
    return rules, rules.count()


# DuckDB SQL shared by the SQL statements of the jobs' results: the cleaned baskets
# and the frequent itemsets / rules at the default thresholds, by brute force
# (every pair and triple of each basket).
BASKETS_CTE = f"baskets AS ({CLEAN_BASKETS_SQL})"


def itemsets_cte(min_support: float = MIN_SUPPORT, source: str = "baskets", n_expr: str = "count(*)") -> str:
    """CTEs ``b``, ``n``, ``occ`` and ``itemsets`` (sets of up to three products)."""
    return f"""
    b AS (SELECT basket_id, list_sort(list_distinct(items)) AS items FROM {source}),
    n AS (SELECT {n_expr}::DOUBLE AS n FROM b),
    occ AS (SELECT basket_id, unnest(items) AS item FROM b),
    cand AS (
      SELECT [item] AS itemsets, count(*) AS freq FROM occ GROUP BY item
      UNION ALL
      SELECT [x.item, y.item], count(*) FROM occ x JOIN occ y ON x.basket_id = y.basket_id AND x.item < y.item
      GROUP BY x.item, y.item
      UNION ALL
      SELECT [x.item, y.item, z.item], count(*) FROM occ x
        JOIN occ y ON x.basket_id = y.basket_id AND x.item < y.item
        JOIN occ z ON y.basket_id = z.basket_id AND y.item < z.item
      GROUP BY x.item, y.item, z.item),
    itemsets AS (
      SELECT itemsets, len(itemsets)::INTEGER AS n_items, freq::BIGINT AS freq, freq / n.n AS support, n.n AS n
      FROM cand, n WHERE freq / n.n >= {min_support})"""


def rules_cte(min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT) -> str:
    """CTE ``rules`` over ``itemsets``: every split passing both bounds."""
    return f"""
    splits AS (
      SELECT s.freq AS f_s, s.n AS n,
             list_filter(s.itemsets, lambda x, i: ((m.mask >> (i - 1)) & 1) = 1) AS antecedents,
             list_filter(s.itemsets, lambda x, i: ((m.mask >> (i - 1)) & 1) = 0) AS consequents
      FROM itemsets s, range(1, 7) m(mask)
      WHERE s.n_items >= 2 AND m.mask <= (1 << s.n_items) - 2),
    rules AS (
      SELECT p.antecedents, p.consequents, p.f_s / p.n AS support,
             p.f_s::DOUBLE / a.freq::DOUBLE AS confidence,
             (p.f_s::DOUBLE * p.n) / (a.freq::DOUBLE * c.freq::DOUBLE) AS lift,
             a.freq / p.n AS antecedent_support, c.freq / p.n AS consequent_support
      FROM splits p JOIN itemsets a ON a.itemsets = p.antecedents JOIN itemsets c ON c.itemsets = p.consequents
      WHERE p.f_s::DOUBLE / a.freq::DOUBLE >= {min_confidence}
        AND (p.f_s::DOUBLE * p.n) / (a.freq::DOUBLE * c.freq::DOUBLE) >= {min_lift})"""


RULE_METRICS_CTE = """
    metrics AS (
      SELECT *, support - antecedent_support * consequent_support AS leverage,
             CASE WHEN confidence >= 1 THEN 'Infinity'::DOUBLE
                  ELSE (1 - consequent_support) / (1 - confidence) END AS conviction,
             CASE WHEN greatest(support * (1 - antecedent_support),
                                antecedent_support * (consequent_support - support)) = 0 THEN 0.0
                  ELSE (support - antecedent_support * consequent_support)
                       / greatest(support * (1 - antecedent_support),
                                  antecedent_support * (consequent_support - support)) END AS zhangs_metric,
             support / (antecedent_support + consequent_support - support) AS jaccard,
             CASE WHEN consequent_support >= 1 THEN 0.0
                  ELSE (confidence - consequent_support) / (1 - consequent_support) END AS certainty,
             (support / antecedent_support + support / consequent_support) / 2 AS kulczynski
      FROM rules)"""

DEFAULT_RULES_WITH = f"WITH {BASKETS_CTE}, {itemsets_cte()}, {rules_cte()}"
