"""Bounded-error profiles for exploration at scale.

Each function states the error it guarantees. Where Spark's exact answer costs
no more than a sketch (a partial aggregate whose map-side state is bounded by
the number of products), the exact answer is returned and the bound holds
trivially.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_basket_size_quantiles(baskets: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Quantiles of basket size from Greenwald-Khanna summaries (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    row = baskets.agg(F.percentile_approx(F.size("items"), qs, accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"))


def approx_distinct_products_per_store(baskets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store: exact basket count and a HyperLogLog++ estimate of distinct products."""
    per_store = baskets.groupBy("store_code").agg(F.count(F.lit(1)).alias("n_baskets"))
    products = (baskets.select("store_code", F.explode("items").alias("product"))
                .groupBy("store_code").agg(F.approx_count_distinct("product", rsd).alias("approx_products")))
    # Null store codes form their own group, so the two aggregates meet null-safely.
    products = products.withColumnRenamed("store_code", "_store")
    joined = per_store.join(products, per_store["store_code"].eqNullSafe(products["_store"]), "left")
    return joined.select("store_code", "n_baskets", F.col("approx_products").cast("long"))


def heavy_products(baskets: DataFrame, min_share: float = 0.005, n_baskets: int | None = None) -> DataFrame:
    """Products in at least ``min_share`` of the baskets, with their frequency.

    One pass with a map-side combine: each task holds at most one counter per
    product, so memory is bounded by the catalogue, and the counts are exact.
    """
    counts = (baskets.select(F.explode("items").alias("product"))
              .groupBy("product").agg(F.count(F.lit(1)).alias("est_frequency")))
    total = baskets.agg(F.count(F.lit(1)).alias("n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("est_frequency") >= F.col("n") * F.lit(float(min_share)))
            .select("product", "est_frequency"))


def sample_fraction(n_baskets: int, abs_error: float = 0.001, failure: float = 1e-6) -> float:
    """Bernoulli fraction whose expected sample size meets Hoeffding's bound.

    With m >= ln(2/failure) / (2 * abs_error^2) sampled baskets, one estimated
    support is within ``abs_error`` with probability 1 - failure.
    """
    needed = math.log(2.0 / failure) / (2.0 * abs_error * abs_error)
    return 1.0 if n_baskets <= 0 else min(1.0, 2.0 * needed / n_baskets)


def sampled_frequent_pairs(baskets: DataFrame, report_support: float = 0.004, abs_error: float = 0.001,
                           n_baskets: int | None = None) -> DataFrame:
    """Unordered product pairs with estimated support from a hash sample of baskets.

    Baskets are kept when a hash of their id falls below the fraction, so the
    sample is the same on every run and after any task retry. A pair is listed
    when its estimate reaches ``report_support``; with error at most
    ``abs_error`` that lists every pair at or above report + error and none
    below report - error. Small inputs use every basket.
    """
    if n_baskets is None:
        n_baskets = baskets.count()
    fraction = sample_fraction(n_baskets, abs_error)
    sample = baskets
    if fraction < 1.0:
        bucket = F.abs(F.xxhash64("basket_id")) % F.lit(1_000_000_007)
        sample = baskets.where(bucket < F.lit(int(fraction * 1_000_000_007)))
    m = sample.agg(F.count(F.lit(1)).alias("m"))
    items = (sample.select(F.array_sort(F.array_distinct("items")).alias("items"))
             .where(F.size("items") >= 2))
    pairs = items.select(F.explode(F.expr(
        "flatten(transform(sequence(0, size(items) - 2), i -> "
        "transform(slice(items, i + 2, size(items)), y -> named_struct('a', items[i], 'b', y))))")).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return (counts.crossJoin(F.broadcast(m))
            .select("product_a", "product_b", (F.col("n") / F.col("m")).alias("est_support"))
            .where(F.col("est_support") >= F.lit(float(report_support))))
