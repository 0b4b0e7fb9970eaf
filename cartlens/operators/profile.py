"""Profiles of the raw feed and of the cleaned baskets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.ranking import top_n_ranked, with_global_rank


def product_occurrences(baskets: DataFrame) -> DataFrame:
    """One row per (basket, product): the exploded basket table."""
    return baskets.select("basket_id", F.explode("items").alias("product"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """``product, frequency``: baskets containing each product (partial aggregation)."""
    return (product_occurrences(baskets).groupBy("product")
            .agg(F.count(F.lit(1)).alias("frequency")))


def item_frequencies(baskets: DataFrame) -> DataFrame:
    """``product, frequency, rank``; rank by frequency descending, then product."""
    counts = item_counts(baskets)
    return with_global_rank(counts, [F.col("frequency").desc(), F.col("product").asc()]) \
        .select("product", "frequency", "rank")


def top_items(baskets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent products, ties by product name."""
    return top_n_ranked(item_counts(baskets), [F.col("frequency").desc(), F.col("product").asc()], n) \
        .select("rank", "product", "frequency")


def basket_sizes(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket_id", F.size("items").cast("int").alias("basket_size"))


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """Baskets per size, one row per size from 1 to the largest, empty sizes included."""
    counts = basket_sizes(baskets).groupBy("basket_size").agg(F.count(F.lit(1)).alias("n_baskets"))
    bins = (counts.agg(F.max("basket_size").alias("mx"))
            .where(F.col("mx").isNotNull())
            .select(F.explode(F.sequence(F.lit(1), F.col("mx"))).alias("basket_size")))
    return (bins.join(counts, "basket_size", "left")
            .select(F.col("basket_size").cast("int"), F.coalesce("n_baskets", F.lit(0)).cast("long").alias("n_baskets")))


def _top_frequencies(baskets: DataFrame, top_n: int | None) -> DataFrame:
    counts = item_counts(baskets)
    if top_n is None:
        return counts.select(F.col("frequency").cast("double").alias("x"))
    return counts.orderBy(F.col("frequency").desc(), F.col("product").asc()).limit(top_n) \
        .select(F.col("frequency").cast("double").alias("x"))


def frequency_histogram(baskets: DataFrame, top_n: int | None = 50, n_bins: int = 20) -> DataFrame:
    """Equal-width histogram of the ``top_n`` highest product frequencies.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    When every value is equal there is a single bin.
    """
    values = _top_frequencies(baskets, top_n)
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > 0)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(n_bins))
    grid = stats.select("lo", "hi", "n", F.explode(
        F.when(F.col("hi") > F.col("lo"), F.sequence(F.lit(1), F.lit(n_bins))).otherwise(F.array(F.lit(1)))
    ).alias("bin"))
    grid = grid.select(
        "bin", "lo", "hi",
        F.when(F.col("hi") > F.col("lo"), F.col("lo") + (F.col("bin") - 1) * width).otherwise(F.col("lo")).alias("bin_start"),
        F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * width).otherwise(F.col("hi")).alias("bin_end"))
    binned = values.crossJoin(F.broadcast(stats.select("lo", "hi"))).select(
        F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col("x") - F.col("lo")) / ((F.col("hi") - F.col("lo")) / F.lit(float(n_bins)))) + 1,
                       F.lit(n_bins))).otherwise(F.lit(1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_products"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "bin_start", "bin_end",
                    F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products")))


def frequency_density(baskets: DataFrame, top_n: int | None = 50, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the ``top_n`` highest frequencies on an even grid.

    Bandwidth is Scott's rule, h = s * n^(-1/5) with the sample deviation s. The
    grid (``points`` rows) is joined to the per-value statistics; each grid point
    sums the kernel over the values with a partial aggregate.
    """
    values = _top_frequencies(baskets, top_n)
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"),
                       F.stddev_samp("x").alias("s")) \
        .where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    # Each value emits its kernel at every grid point (a fixed fan-out of ``points``);
    # the per-point sums are a partial aggregate. ``stats`` is a single row.
    gx = F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(float(points - 1))
    z = (gx - F.col("x")) / F.col("h")
    kernels = (values.crossJoin(F.broadcast(stats))
               .select("x", "lo", "hi", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .select("point", gx.alias("gx"), "n", "h", (F.exp(-0.5 * z * z) * F.lit(inv_sqrt_2pi)).alias("k")))
    dens = kernels.groupBy("point", "gx", "n", "h").agg(F.sum("k").alias("k"))
    return dens.select(F.col("point").cast("int"), F.col("gx").alias("x"),
                       (F.col("k") / (F.col("n") * F.col("h"))).alias("density"))


def basket_summary(baskets: DataFrame) -> DataFrame:
    """One row: n_transactions, n_unique_products, avg and max basket size, top product."""
    sizes = baskets.agg(F.count(F.lit(1)).alias("n_transactions"),
                        F.avg(F.size("items")).alias("avg_basket_size"),
                        F.max(F.size("items")).cast("int").alias("max_basket_size"))
    counts = item_counts(baskets)
    top = counts.agg(F.count(F.lit(1)).alias("n_unique_products"),
                     F.min(F.struct((-F.col("frequency")).alias("nf"), F.col("product"))).alias("best"))
    return sizes.crossJoin(top).select(
        "n_transactions", "n_unique_products", "avg_basket_size", "max_basket_size",
        F.col("best.product").alias("most_frequent_product"),
        (-F.col("best.nf")).alias("most_frequent_count"))


def missing_profile(rows: DataFrame) -> DataFrame:
    """Missing cells per raw position: null cells plus rows whose array is shorter.

    Only non-null cells are exploded, so the work is proportional to the present
    cells; absent positions follow from the row count.
    """
    total = rows.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.greatest(F.coalesce(F.max(F.size("cells")), F.lit(0)), F.lit(1)).alias("w"))
    present = (rows.select(F.posexplode("cells").alias("position", "cell"))
               .where(F.col("cell").isNotNull())
               .groupBy("position").agg(F.count(F.lit(1)).alias("n_present")))
    grid = total.select("n_rows", F.explode(F.sequence(F.lit(0), F.col("w") - 1)).alias("position"))
    return (grid.join(present, "position", "left")
            .select(F.col("position").cast("int"), F.col("n_rows"),
                    (F.col("n_rows") - F.coalesce("n_present", F.lit(0))).alias("n_missing"))
            .withColumn("share_missing", F.col("n_missing") / F.col("n_rows")))


def ingest_summary(rows: DataFrame, baskets: DataFrame) -> DataFrame:
    """One row: raw_rows, distinct_baskets, raw_width, n_baskets, n_products, n_dropped."""
    raw = rows.agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count_distinct("basket_id").alias("distinct_baskets"),
                   F.coalesce(F.max(F.size("cells")), F.lit(0)).cast("int").alias("raw_width"))
    raw = raw.withColumn("raw_width", F.greatest(F.col("raw_width"), F.lit(0)))
    n_baskets = baskets.agg(F.count(F.lit(1)).alias("n_baskets"))
    n_products = item_counts(baskets).agg(F.count(F.lit(1)).alias("n_products"))
    return (raw.crossJoin(n_baskets).crossJoin(n_products)
            .withColumn("n_dropped", F.col("distinct_baskets") - F.col("n_baskets")))


def one_hot_encode(baskets: DataFrame) -> DataFrame:
    """Sparse basket x product incidence: ``basket_id, n_columns, indices``.

    Columns are all products sorted by name, numbered from 0. Each basket's
    products are looked up in that numbering with an equi-join (the catalogue
    side is broadcast when its measured size allows) and regrouped on the
    basket table's own partitioning.
    """
    from cartlens.functions.joins import sized_broadcast

    products = item_counts(baskets).select("product")
    columns = with_global_rank(products, [F.col("product").asc()], "col", start=0).persist()
    n_columns = columns.count()
    occ = product_occurrences(baskets)
    joined = occ.join(sized_broadcast(columns, n_columns), "product")
    return (joined.groupBy("basket_id").agg(F.array_sort(F.collect_list("col")).alias("indices"))
            .select("basket_id", F.lit(n_columns).cast("int").alias("n_columns"), "indices"))
