"""Storefront catalogue: aisles from the shelf plan, search, department tags,
and per-aisle summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.joins import sized_broadcast
from cartlens.functions.numeric import round_half_even

# An ASCII word boundary, spelled out so that accented letters never count as
# word characters whatever the JVM's default for the shorthand is.
ASCII_WORD_BOUNDARY = r"(?:(?<=[A-Za-z0-9_])(?![A-Za-z0-9_])|(?<![A-Za-z0-9_])(?=[A-Za-z0-9_]))"


def placed_products(shelf_plan: DataFrame) -> DataFrame:
    """Shelf plan rows that have an aisle."""
    return shelf_plan.where(F.col("aisle").isNotNull()).select("product", "aisle")


def unsegmented_products(rule_products: DataFrame, shelf_plan: DataFrame) -> DataFrame:
    """Rule products with no aisle in the plan, names compared exactly."""
    return rule_products.join(placed_products(shelf_plan), "product", "left_anti").select("product")


def build_aisles(shelf_plan: DataFrame, unsegmented: DataFrame) -> DataFrame:
    """One row per planned aisle, plus an 'Other products' aisle (id -1) when needed."""
    aisles = (placed_products(shelf_plan).groupBy("aisle")
              .agg(F.array_sort(F.collect_list("product")).alias("products"))
              .select(F.col("aisle").cast("int").alias("id"),
                      F.concat(F.lit("Aisle "), (F.col("aisle") + 1).cast("string")).alias("name"),
                      "products"))
    other = (unsegmented.agg(F.array_sort(F.collect_list("product")).alias("products"))
             .where(F.size("products") > 0)
             .select(F.lit(-1).alias("id"), F.lit("Other products").alias("name"), "products"))
    return aisles.unionByName(other).withColumn("n_products", F.size("products").cast("int"))


def search_catalog(aisles: DataFrame, q: str | None) -> DataFrame:
    """Aisles filtered to products containing ``q`` (literal, ignoring case); emptied aisles vanish."""
    q = (q or "").strip()
    if not q:
        return aisles.select("id", "name", "products", F.size("products").cast("int").alias("n_hits"))
    needle = F.lower(F.lit(q))
    kept = aisles.select("id", "name", F.filter("products", lambda x: F.contains(F.lower(x), needle)).alias("products"))
    return kept.where(F.size("products") > 0).withColumn("n_hits", F.size("products").cast("int"))


def name_variants(name) -> F.Column:
    """The lower-cased name and its singular guesses (ies -> y, minus es, minus s)."""
    n = F.lower(name)
    return F.array_compact(F.array(
        n,
        F.when(n.endswith("ies"), F.regexp_replace(n, "ies$", "y")),
        F.when(n.endswith("es"), F.regexp_replace(n, "es$", "")),
        F.when(n.endswith("s"), F.regexp_replace(n, "s$", "")),
    ))


def tag_products(products: DataFrame, patterns: DataFrame, default_tag: str = "other",
                 n_patterns: int | None = None) -> DataFrame:
    """Tag each product with the first pattern (lowest priority) matching any variant.

    The pattern table is small and broadcast after a size check; each product is
    tested against every pattern once (a theta join), and ``min_by`` per product
    keeps the earliest match. Unmatched products get ``default_tag``.
    """
    pats = patterns.select("priority", "tag",
                           F.regexp_replace(F.col("pattern"), r"\\b", ASCII_WORD_BOUNDARY)
                           .alias("regex"))
    prods = products.select("product").withColumn("variants", name_variants(F.col("product")))
    hits = prods.join(sized_broadcast(pats, n_patterns),
                      F.exists("variants", lambda v: F.regexp_like(v, F.col("regex"))), "inner")
    best = hits.groupBy("product").agg(F.min_by(F.struct("tag", "priority"), "priority").alias("best"))
    return (prods.select("product").join(best, "product", "left")
            .select("product", F.coalesce(F.col("best.tag"), F.lit(default_tag)).alias("tag"),
                    F.col("best.priority").cast("int").alias("priority")))


def segment_summary(segments: DataFrame, frequencies: DataFrame, top_n: int = 5,
                    segment_col: str = "aisle") -> DataFrame:
    """Per segment: size, share of all products (3 places), and its top products by frequency."""
    seg = segments.join(frequencies.select("product", "frequency"), "product", "left") \
        .withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    total = seg.agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy(segment_col).orderBy(F.col("frequency").desc(), F.col("product").asc())
    # The rank filter is applied before the shuffle too, so no task sorts a whole segment.
    top = (seg.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_n)
           .groupBy(F.col(segment_col).alias("_segment"))
           .agg(F.sort_array(F.collect_list(F.struct("_r", "product"))).alias("_top")))
    sizes = seg.groupBy(segment_col).agg(F.count(F.lit(1)).alias("size"))
    return (sizes.join(top, F.col(segment_col).eqNullSafe(F.col("_segment"))).crossJoin(F.broadcast(total))
            .select(F.col(segment_col), F.col("size"),
                    round_half_even(F.col("size") / F.col("total"), 3).alias("share"),
                    F.transform("_top", lambda s: s["product"]).alias("top_products")))


def largest_segment(summary: DataFrame, segment_col: str = "aisle") -> DataFrame:
    """The segment with the most products; ties go to the smallest number."""
    return summary.orderBy(F.col("size").desc(), F.col(segment_col).asc()).limit(1)


def aisle_affinity(baskets: DataFrame, shelf_plan: DataFrame) -> DataFrame:
    """For every two aisles that some basket visits both of: visits to each, to both, and their lift.

    A basket visits an aisle when it holds a product of it, names compared exactly, and
    counts once however many it holds. Baskets are merged by the set of aisles they
    visit before pairs are made, so pairs cost as much as there are different sets.
    """
    n_baskets = baskets.count()
    placed = placed_products(shelf_plan).distinct()
    visits = (baskets.select("basket_id", F.explode("items").alias("product"))
              .join(sized_broadcast(placed), "product")
              .groupBy("basket_id").agg(F.array_sort(F.collect_set("aisle")).alias("aisles"))
              .groupBy("aisles").agg(F.count(F.lit(1)).alias("n")))
    pairs = (visits.select("aisles", "n", F.explode("aisles").alias("aisle_a"))
             .select("aisle_a", "n", F.explode("aisles").alias("aisle_b")).where("aisle_a <= aisle_b")
             .groupBy("aisle_a", "aisle_b").agg(F.sum("n").alias("n_both")))
    alone = pairs.where("aisle_a = aisle_b")
    lift = F.col("n_both").cast("double") * F.lit(n_baskets) / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.where("aisle_a < aisle_b")
            .join(alone.select("aisle_a", F.col("n_both").alias("n_a")), "aisle_a")
            .join(alone.select("aisle_b", F.col("n_both").alias("n_b")), "aisle_b")
            .select("aisle_a", "aisle_b", "n_a", "n_b", "n_both", lift.alias("lift")))
