"""The bounded-error profiles stay within their stated error of the exact answers."""

import itertools

from pyspark.sql import functions as F

from cartlens.plans import profiling
from cartlens.plans.common import baskets


def test_size_quantiles_within_rank_error(spark, small_dir):
    sizes = sorted(r.n_items for r in baskets(spark, small_dir).collect())
    n = len(sizes)
    for row in profiling.approx_basket_size_quantiles(spark, small_dir).collect():
        below = sum(1 for s in sizes if s < row.value) / n
        at_most = sum(1 for s in sizes if s <= row.value) / n
        assert below <= row.q + 0.01 and at_most >= row.q - 0.01


def test_distinct_products_per_store_within_five_percent(spark, small_dir):
    exact = {r.store_code: r.n for r in baskets(spark, small_dir)
             .select("store_code", F.explode("items").alias("p")).groupBy("store_code")
             .agg(F.count_distinct("p").alias("n")).collect()}
    got = profiling.approx_distinct_products_per_store(spark, small_dir).collect()
    assert {r.store_code for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_products - exact[r.store_code]) <= 0.05 * exact[r.store_code]


def test_heavy_products_meet_bounds(spark, small_dir):
    freq = {r.product: r.frequency for r in profiling.item_frequencies(spark, small_dir).collect()}
    n = baskets(spark, small_dir).count()
    got = {r.product: r.est_frequency for r in profiling.approx_item_frequencies(spark, small_dir).collect()}
    assert all(p in got for p, f in freq.items() if f >= 0.005 * n)
    assert all(freq[p] >= 0.0025 * n and abs(e - freq[p]) <= 0.0005 * n for p, e in got.items())


def test_sampled_pairs_meet_bounds(spark, small_dir):
    lists = [sorted(set(r.items)) for r in baskets(spark, small_dir).collect()]
    n = len(lists)
    true = {}
    for items in lists:
        for pair in itertools.combinations(items, 2):
            true[pair] = true.get(pair, 0) + 1
    got = {(r.product_a, r.product_b): r.est_support for r in profiling.sampled_frequent_pairs(spark, small_dir).collect()}
    assert all(p in got for p, c in true.items() if c / n >= 0.006)
    assert all(true.get(p, 0) / n >= 0.002 and abs(s - true.get(p, 0) / n) <= 0.001 for p, s in got.items())


def test_histogram_and_density_match_numpy(spark, small_dir):
    import math

    import numpy as np

    freq = sorted(((-r.frequency, r.product) for r in profiling.item_frequencies(spark, small_dir).collect()))[:50]
    x = np.array([-f for f, _ in freq], dtype=float)
    lo, hi = x.min(), x.max()
    counts, edges = np.histogram(x, bins=20, range=(lo, hi))
    got = sorted(profiling.frequency_histogram(spark, small_dir).collect(), key=lambda r: r.bin)
    assert [r.n_products for r in got] == counts.tolist()
    assert np.allclose([r.bin_start for r in got], edges[:-1])
    h = x.std(ddof=1) * len(x) ** -0.2
    dens = sorted(profiling.frequency_density(spark, small_dir).collect(), key=lambda r: r.point)
    assert len(dens) == 200
    for r in dens[::37]:
        want = np.exp(-0.5 * ((r.x - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-9)
