"""Storefront jobs: aisles from the shelf plan, catalogue search, tags, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import catalog
from cartlens.operators.profile import item_counts
from cartlens.operators.rules import rule_products
from cartlens.plans.common import BASKETS_CTE, DEFAULT_RULES_WITH, baskets, default_rules, raw_rows
from cartlens.sources.feed import clean_feed
from cartlens.sources.tables import read_table


def _unsegmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.unsegmented_products(rule_products(default_rules(spark, data_dir)),
                                        read_table(spark, data_dir, "shelf_plan"))


def unsegmented_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule products the shelf plan places in no aisle (names compared exactly)."""
    return _unsegmented(spark, data_dir)


def build_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.build_aisles(read_table(spark, data_dir, "shelf_plan"), _unsegmented(spark, data_dir))


def search_catalog(spark: SparkSession, data_dir: str, q: str = "Cream") -> DataFrame:
    return catalog.search_catalog(build_aisles(spark, data_dir), q)


def tag_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department tag for every sold product from the ordered pattern table."""
    products = item_counts(baskets(spark, data_dir)).select("product")
    return catalog.tag_products(products, read_table(spark, data_dir, "tag_patterns"))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shelf-plan aisle: size, share of placed products, five best sellers."""
    placed = catalog.placed_products(read_table(spark, data_dir, "shelf_plan"))
    # The baskets are read once; only the products' counts are needed again.
    freq = item_counts(clean_feed(raw_rows(spark, data_dir))).persist()
    return catalog.segment_summary(placed, freq, 5, "aisle").select(
        F.col("aisle").cast("int"), "size", "share", "top_products")


def largest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.largest_segment(segment_summary(spark, data_dir), "aisle")


def aisle_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each pair of planned aisles is shopped together, to place aisles side by side."""
    return catalog.aisle_affinity(baskets(spark, data_dir), read_table(spark, data_dir, "shelf_plan"))


# The same results stated in DuckDB SQL (input tables registered as views), for the tests.
_CATALOG_WITH = f"""{DEFAULT_RULES_WITH},
rp AS (SELECT DISTINCT unnest(list_concat(antecedents, consequents)) AS product FROM rules),
placed AS (SELECT product, aisle FROM shelf_plan WHERE aisle IS NOT NULL),
unseg AS (SELECT product FROM rp WHERE product NOT IN (SELECT product FROM placed)),
aisles AS (
  SELECT aisle::INTEGER AS id, 'Aisle ' || (aisle + 1)::VARCHAR AS name, list_sort(list(product)) AS products
  FROM placed GROUP BY aisle
  UNION ALL
  SELECT -1, 'Other products', list_sort(list(product)) FROM unseg HAVING count(*) > 0)"""

UNSEGMENTED_PRODUCTS_SQL = f"{_CATALOG_WITH} SELECT product FROM unseg"

BUILD_AISLES_SQL = f"{_CATALOG_WITH} SELECT id, name, products, len(products)::INTEGER AS n_products FROM aisles"

SEARCH_CATALOG_SQL = f"""{_CATALOG_WITH}
SELECT id, name, kept AS products, len(kept)::INTEGER AS n_hits
FROM (SELECT id, name, list_filter(products, lambda x: contains(lower(x), 'cream')) AS kept FROM aisles)
WHERE len(kept) > 0"""

_SEGMENT_WITH = f"""WITH {BASKETS_CTE},
counts AS (SELECT item AS product, count(*) AS frequency FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item),
seg AS (SELECT p.product, p.aisle, coalesce(c.frequency, 0) AS frequency
        FROM (SELECT product, aisle FROM shelf_plan WHERE aisle IS NOT NULL) p LEFT JOIN counts c USING (product)),
r AS (SELECT *, row_number() OVER (PARTITION BY aisle ORDER BY frequency DESC, product) AS rn FROM seg),
summary AS (
  SELECT aisle::INTEGER AS aisle, count(*) AS size,
         round_even(count(*) / (SELECT count(*) FROM seg) * 1000, 0) / 1000 AS share,
         list(product ORDER BY rn) FILTER (WHERE rn <= 5) AS top_products
  FROM r GROUP BY aisle)"""

SEGMENT_SUMMARY_SQL = f"{_SEGMENT_WITH} SELECT * FROM summary"

LARGEST_SEGMENT_SQL = f"{_SEGMENT_WITH} SELECT * FROM summary ORDER BY size DESC, aisle LIMIT 1"

AISLE_AFFINITY_SQL = f"""WITH {BASKETS_CTE},
visits AS (SELECT DISTINCT b.basket_id, s.aisle FROM (SELECT basket_id, unnest(items) AS product FROM baskets) b
           JOIN shelf_plan s USING (product) WHERE s.aisle IS NOT NULL),
alone AS (SELECT aisle, count(*) AS n FROM visits GROUP BY aisle),
pairs AS (SELECT x.aisle AS aisle_a, y.aisle AS aisle_b, count(*) AS n_both
          FROM visits x JOIN visits y ON x.basket_id = y.basket_id AND x.aisle < y.aisle GROUP BY ALL)
SELECT aisle_a, aisle_b, a.n AS n_a, b.n AS n_b, n_both,
       n_both::DOUBLE * (SELECT count(*) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.aisle = aisle_a JOIN alone b ON b.aisle = aisle_b"""

TAG_PRODUCTS_SQL = f"""WITH {BASKETS_CTE},
products AS (SELECT DISTINCT unnest(items) AS product FROM baskets),
v AS (SELECT product, list_filter([lower(product),
        CASE WHEN suffix(lower(product), 'ies') THEN regexp_replace(lower(product), 'ies$', 'y') END,
        CASE WHEN suffix(lower(product), 'es') THEN regexp_replace(lower(product), 'es$', '') END,
        CASE WHEN suffix(lower(product), 's') THEN regexp_replace(lower(product), 's$', '') END],
        lambda x: x IS NOT NULL) AS variants FROM products),
hits AS (SELECT v.product, t.priority, t.tag FROM v, tag_patterns t
         WHERE len(list_filter(v.variants, lambda x: regexp_matches(x, t.pattern))) > 0),
best AS (SELECT product, arg_min(tag, priority) AS tag, min(priority) AS priority FROM hits GROUP BY product)
SELECT p.product, coalesce(best.tag, 'other') AS tag, best.priority::INTEGER AS priority
FROM products p LEFT JOIN best USING (product)"""
