"""Profiling jobs over the cleaned baskets and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import approx, profile, quality
from cartlens.operators.mining import weighted_baskets as _weighted
from cartlens.plans.common import BASKETS_CTE, baskets, raw_rows


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.item_frequencies(baskets(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_items(baskets(spark, data_dir), 20)


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.basket_sizes(baskets(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.basket_size_histogram(baskets(spark, data_dir))


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.frequency_histogram(baskets(spark, data_dir), top_n=50, n_bins=20)


def frequency_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.frequency_density(baskets(spark, data_dir), top_n=50, points=200)


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.basket_summary(baskets(spark, data_dir))


def weighted_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weighted(baskets(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_message_report(raw_rows(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(raw_rows(spark, data_dir))


def product_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_spelling_variants(baskets(spark, data_dir))


def monthly_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.monthly_item_frequencies(baskets(spark, data_dir))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_basket_size_quantiles(baskets(spark, data_dir))


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_products_per_store(baskets(spark, data_dir))


def approx_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in at least 0.5% of baskets (the heavy hitters), with their counts."""
    return approx.heavy_products(baskets(spark, data_dir), min_share=0.005)


def sampled_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with estimated support >= 0.004, within 0.001 of the truth."""
    return approx.sampled_frequent_pairs(baskets(spark, data_dir), report_support=0.004,
                                         abs_error=0.001)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse 0/1 incidence rows: column numbers of each basket's products."""
    return profile.one_hot_encode(baskets(spark, data_dir))


# The same results stated in DuckDB SQL (input tables registered as views), for the tests.
ITEM_COUNTS_WITH = f"WITH {BASKETS_CTE}, counts AS (SELECT item AS product, count(*) AS frequency FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item)"

ITEM_FREQUENCIES_SQL = f"""{ITEM_COUNTS_WITH}
SELECT product, frequency, (row_number() OVER (ORDER BY frequency DESC, product))::INTEGER AS rank FROM counts"""

TOP_ITEMS_SQL = f"""{ITEM_COUNTS_WITH}
SELECT * FROM (SELECT (row_number() OVER (ORDER BY frequency DESC, product))::INTEGER AS rank, product, frequency
               FROM counts) WHERE rank <= 20"""

BASKET_SIZES_SQL = f"WITH {BASKETS_CTE} SELECT basket_id, len(items)::INTEGER AS basket_size FROM baskets"

BASKET_SIZE_HISTOGRAM_SQL = f"""WITH {BASKETS_CTE},
sizes AS (SELECT len(items) AS s FROM baskets)
SELECT g.s::INTEGER AS basket_size, count(sizes.s)::BIGINT AS n_baskets
FROM (SELECT unnest(range(1, (SELECT max(s) FROM sizes) + 1)) AS s) g LEFT JOIN sizes ON sizes.s = g.s
GROUP BY g.s"""

BASKET_SUMMARY_SQL = f"""{ITEM_COUNTS_WITH}
SELECT (SELECT count(*) FROM baskets) AS n_transactions, (SELECT count(*) FROM counts) AS n_unique_products,
       (SELECT avg(len(items)) FROM baskets) AS avg_basket_size,
       (SELECT max(len(items)) FROM baskets)::INTEGER AS max_basket_size,
       (SELECT product FROM counts ORDER BY frequency DESC, product LIMIT 1) AS most_frequent_product,
       (SELECT frequency FROM counts ORDER BY frequency DESC, product LIMIT 1) AS most_frequent_count"""

WEIGHTED_BASKETS_SQL = f"""WITH {BASKETS_CTE}
SELECT s AS items, len(s)::INTEGER AS n_items, count(*) AS weight
FROM (SELECT list_sort(items) AS s FROM baskets) GROUP BY s"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT store_code, sum(c)::BIGINT AS n_messages, count(*) AS n_baskets, (sum(c) - count(*))::BIGINT AS n_repeats,
       max(c)::BIGINT AS max_copies
FROM (SELECT store_code, basket_id, count(*) AS c FROM basket_rows GROUP BY store_code, basket_id)
GROUP BY store_code"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH one AS (SELECT basket_id, any_value(store_code) AS store_code,
                    any_value(epoch_us(received_at) - epoch_us(checkout_at)) AS lag
             FROM basket_rows GROUP BY basket_id)
SELECT store_code, count(*) AS n_baskets, count(*) FILTER (WHERE lag > 86400000000) AS n_late,
       count(*) FILTER (WHERE lag > 86400000000) / count(*) AS share_late, max(lag) / 3.6e9 AS max_lag_hours
FROM one GROUP BY store_code"""

PRODUCT_SPELLING_VARIANTS_SQL = f"""WITH {BASKETS_CTE},
names AS (SELECT unnest(items) AS name FROM baskets)
SELECT lower(name) AS name_key, list_sort(list_distinct(list(name))) AS spellings,
       len(list_distinct(list(name)))::INTEGER AS n_spellings, count(*) AS n_baskets
FROM names GROUP BY lower(name) HAVING len(list_distinct(list(name))) >= 2"""

MONTHLY_ITEM_FREQUENCIES_SQL = f"""WITH {BASKETS_CTE},
m AS (SELECT strftime(timezone('UTC', checkout_at), '%Y-%m') AS month, items FROM baskets),
tot AS (SELECT month, count(*) AS t FROM m GROUP BY month),
c AS (SELECT month, product, count(*) AS n_baskets FROM (SELECT month, unnest(items) AS product FROM m)
      GROUP BY month, product)
SELECT c.month, c.product, c.n_baskets, c.n_baskets / tot.t AS share FROM c JOIN tot USING (month)"""

ONE_HOT_ENCODE_SQL = f"""{ITEM_COUNTS_WITH},
cols AS (SELECT product, (row_number() OVER (ORDER BY product) - 1)::INTEGER AS col FROM counts)
SELECT o.basket_id, (SELECT count(*) FROM cols)::INTEGER AS n_columns, list_sort(list(cols.col)) AS indices
FROM (SELECT basket_id, unnest(items) AS product FROM baskets) o JOIN cols USING (product)
GROUP BY o.basket_id"""

