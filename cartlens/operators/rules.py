"""Searching, filtering, ranking and reporting association rules."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.cleaning import strip_cell
from cartlens.functions.joins import sized_broadcast
from cartlens.functions.numeric import round_half_even
from cartlens.functions.ranking import top_n_ranked

def rule_key_order():
    """Tie-breakers that make every rule order total: antecedents, then consequents."""
    return [F.col("antecedents").asc(), F.col("consequents").asc()]


def mentions(needle: str):
    """Predicate: some name on either side contains ``needle`` (literal, ignoring case)."""
    text = F.lower(F.lit(needle))
    return F.exists(F.concat("antecedents", "consequents"), lambda x: F.contains(F.lower(x), text))


def search_rules(rules: DataFrame, needle: str | None) -> DataFrame:
    """Rules mentioning ``needle``; a null or blank needle keeps every rule."""
    needle = (needle or "").strip()
    return rules.where(mentions(needle)) if needle else rules


def threshold_rules(rules: DataFrame, min_confidence: float | None = 0.0, min_lift: float | None = 0.0) -> DataFrame:
    """Inclusive lower bounds; a zero or null bound disables its filter."""
    if min_confidence:
        rules = rules.where(F.col("confidence") >= F.lit(float(min_confidence)))
    if min_lift:
        rules = rules.where(F.col("lift") >= F.lit(float(min_lift)))
    return rules


def explore_rules(rules: DataFrame, product: str | None = None, min_confidence: float | None = 0.0,
                  min_lift: float | None = 0.0, sort_by: str | None = "lift", ascending: bool = False,
                  limit: int | None = None) -> DataFrame:
    """Search, bound, sort on any rule column, and number the first ``limit`` rows.

    An unknown ``sort_by`` sorts by lift; ties end in antecedents, then
    consequents. A zero or absent limit keeps every matching rule.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must be zero, positive or None")
    picked = threshold_rules(search_rules(rules, product), min_confidence, min_lift)
    key = sort_by if sort_by in rules.columns and sort_by not in ("antecedents", "consequents") else "lift"
    order = [F.col(key).asc() if ascending else F.col(key).desc(), *rule_key_order()]
    if limit:
        return top_n_ranked(picked, order, limit)
    from cartlens.functions.ranking import with_global_rank
    return with_global_rank(picked, order)


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rules with the highest lift, numbered 1..n, unrounded."""
    return top_n_ranked(rules, [F.col("lift").desc(), *rule_key_order()], n)


def top_combinations(rules: DataFrame, n: int = 10) -> DataFrame:
    """Report of the top rules by lift: support and confidence to 4 places, lift to 2."""
    top = top_rules(rules, n)
    return top.select("rank", F.array_sort("antecedents").alias("antecedents"),
                      F.array_sort("consequents").alias("consequents"),
                      round_half_even(F.col("support"), 4).alias("support"),
                      round_half_even(F.col("confidence"), 4).alias("confidence"),
                      round_half_even(F.col("lift"), 2).alias("lift"))


def scale_rule_metrics(ranked: DataFrame) -> DataFrame:
    """Scale support and confidence by their maximum and lift min-max (0.5 if constant)."""
    stats = ranked.agg(F.max("support").alias("max_s"), F.max("confidence").alias("max_c"),
                       F.min("lift").alias("min_l"), F.max("lift").alias("max_l"))
    lift_range = F.col("max_l") - F.col("min_l")
    return ranked.crossJoin(F.broadcast(stats)).select(
        "rank",
        F.try_divide(F.col("support"), F.col("max_s")).alias("support_scaled"),
        F.try_divide(F.col("confidence"), F.col("max_c")).alias("confidence_scaled"),
        F.when(lift_range > 0, (F.col("lift") - F.col("min_l")) / lift_range).otherwise(F.lit(0.5))
        .alias("lift_scaled"))


def rule_products(rules: DataFrame) -> DataFrame:
    """Distinct products on either side of any rule (case-sensitive)."""
    return (rules.select(F.explode(F.array_union("antecedents", "consequents")).alias("product"))
            .distinct())


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` itemsets with the highest support, ties by itemset."""
    return top_n_ranked(itemsets, [F.col("support").desc(), F.col("itemsets").asc()], n) \
        .select("rank", "itemsets", "freq", "support")


def _names_with(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs (needle, name) where the name contains the needle, both lower-cased.

    A name is listed under all its pieces of one to three characters, and a needle looks up its beginning,
    so no text meets names that share nothing with it.
    """
    pieces = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.array(
        *(F.substring(F.col("name"), i, F.lit(n)) for n in (1, 2, 3))))
    index = names.where("name <> ''").select("name", F.explode(F.array_distinct(F.flatten(pieces))).alias("piece"))
    return (texts.where("needle <> ''").withColumn("piece", F.substring("needle", 1, 3)).join(index, "piece")
            .where(F.contains("name", "needle")).select("needle", "name"))


def answer_rule_requests(requests: DataFrame, rules: DataFrame, n_rules: int | None = None,
                         default_limit: int = 50, max_limit: int = 500) -> DataFrame:
    """Answer a table of explorer requests against one rule table.

    Each request carries its own search text, bounds, sort column and limit. Equal questions are answered
    once. A search text first finds the product names that contain it, and these names find their rules;
    a question without search text looks at all rules, of which each task passes on its best ones only.
    """
    from pyspark.sql import Window

    from cartlens.functions.joins import sized_broadcast

    metric_cols = [c for c in rules.columns if c not in ("antecedents", "consequents")]
    question = ["needle", "min_c", "min_l", "sort_key", "lim"]
    asked = requests.select(
        "request_id",
        F.coalesce(F.lower(strip_cell(F.col("product"))), F.lit("")).alias("needle"),
        F.greatest(F.coalesce("min_confidence", F.lit(0.0)), F.lit(0.0)).alias("min_c"),
        F.greatest(F.coalesce("min_lift", F.lit(0.0)), F.lit(0.0)).alias("min_l"),
        F.when(F.col("sort_by").isin(metric_cols), F.col("sort_by")).otherwise("lift").alias("sort_key"),
        F.least(F.greatest(F.coalesce("row_limit", F.lit(default_limit)), F.lit(1)), F.lit(max_limit)).alias("lim"))
    questions = asked.select(*question).distinct()
    names = F.array_distinct(F.transform(F.concat("antecedents", "consequents"), F.lower))
    listed = rules.select("antecedents", "consequents", *metric_cols, names.alias("names"))
    # The empty name lists every rule for questions without search text.
    listed = listed.withColumn("name", F.explode(F.array_append("names", F.lit(""))))
    found = _names_with(questions.select("needle").distinct(), listed.select("name").distinct())
    found = found.unionAll(questions.where("needle = ''").select("needle", F.col("needle").alias("name")).distinct())
    # A rule with several fitting names is kept at the first of them.
    first = F.array_min(F.filter("names", lambda name: F.contains(name, F.col("needle")))) == F.col("name")
    fits = ((F.col("needle") == "") | first) & (F.col("confidence") >= F.col("min_c")) & (F.col("lift") >= F.col("min_l"))
    joined = questions.join(found, "needle").join(sized_broadcast(listed), "name").where(fits)
    sort_value = F.col("lift")
    for name in metric_cols:
        sort_value = F.when(F.col("sort_key") == name, F.col(name)).otherwise(sort_value)
    w = Window.partitionBy(*question).orderBy(sort_value.desc(), *rule_key_order())
    ranked = (joined.withColumn("rank", F.row_number().over(w).cast("int"))
              .where((F.col("rank") <= max_limit) & (F.col("rank") <= F.col("lim"))))
    answers = ranked.select(*question, "rank", F.array_sort("antecedents").alias("antecedents"),
                            F.array_sort("consequents").alias("consequents"),
                            round_half_even(F.col("support"), 4).alias("support"),
                            round_half_even(F.col("confidence"), 4).alias("confidence"),
                            round_half_even(F.col("lift"), 2).alias("lift"))
    return asked.join(answers, question).drop(*question)


def rule_lift_by_group(baskets: DataFrame, rules: DataFrame, group: list[str]) -> DataFrame:
    """Lift of every rule within each group of baskets that holds both of its sides somewhere.

    The distinct sides of all rules, and each rule's two sides together, are counted in one
    pass: a basket meets a side through one product, the one that the fewest sides share, and
    holds it when the others are there too. So baskets are never put together again.
    """
    both = F.array_sort(F.array_union("antecedents", "consequents"))
    rules = rules.select("antecedents", "consequents", F.array_sort("antecedents").alias("_a"),
                         F.array_sort("consequents").alias("_c"), both.alias("_b")).persist()
    sides = rules.select(F.explode(F.array("_a", "_c", "_b")).alias("side")).distinct()
    parts = sides.select("side", F.explode("side").alias("item"))
    shared = parts.groupBy("item").agg(F.count(F.lit(1)).alias("_sides"))
    keys = parts.join(shared, "item").groupBy("side").agg(F.min(F.struct("_sides", "item"))["item"].alias("item"))
    items = baskets.select(*group, "items", F.explode(F.array_distinct("items")).alias("item"))
    # Counts per group and side are small, and three joins read them.
    held = (items.join(sized_broadcast(keys, 3 * rules.count()), "item")
            .where((F.size("side") == 1) | F.forall("side", lambda x: F.array_contains("items", x)))
            .groupBy(*group, "side").agg(F.count(F.lit(1)).alias("_held"))).persist()
    sizes = baskets.groupBy(*group).agg(F.count(F.lit(1)).alias("n_baskets"))
    counts = lambda side, name: held.select(*group, F.col("side").alias(side), F.col("_held").alias(name))
    return (rules.join(counts("_a", "_na"), "_a").join(counts("_c", "_nc"), [*group, "_c"])
            .join(counts("_b", "n_both"), [*group, "_b"], "left").join(sizes, group)
            .withColumn("n_both", F.coalesce("n_both", F.lit(0)))
            .select(*group, "antecedents", "consequents", "n_baskets", "n_both",
                    (F.col("n_both") * F.col("n_baskets") / (F.col("_na") * F.col("_nc"))).alias("lift")))


def rule_threshold_grid(itemsets: DataFrame, rules: DataFrame, min_supports: list[float],
                        min_confidences: list[float], min_lifts: list[float]) -> DataFrame:
    """What every combination of thresholds yields: itemsets, rules, their products and highest lift.

    ``itemsets`` and ``rules`` are mined once, at the lowest thresholds. Each rule is first
    reduced to the highest thresholds it reaches, so only one row per such cell (and product)
    is spread over the combinations below it.
    """
    lists = {"support": min_supports, "confidence": min_confidences, "lift": min_lifts}
    keys = [f"min_{name}" for name in lists]

    def reached(name: str):
        return F.filter(F.array(*[F.lit(float(t)) for t in lists[name]]), lambda t: t <= F.col(name))

    def spread(cells: DataFrame, names=tuple(lists)) -> DataFrame:
        for name in names:
            cells = cells.withColumn(f"min_{name}", F.explode(reached(name)))
        return cells

    highest = [F.array_max(reached(name)).alias(name) for name in lists]
    sets = (spread(itemsets.groupBy(highest[0]).agg(F.count(F.lit(1)).alias("n")), ["support"])
            .groupBy("min_support").agg(F.sum("n").alias("n_itemsets")))
    counts = (spread(rules.select(*highest, F.col("lift").alias("top_lift")).groupBy(*lists)
                     .agg(F.count(F.lit(1)).alias("n"), F.max("top_lift").alias("top_lift")))
              .groupBy(*keys).agg(F.sum("n").alias("n_rules"), F.max("top_lift").alias("top_lift")))
    products = (spread(rules.select(*highest, F.explode(F.array_union("antecedents", "consequents")).alias("product"))
                       .distinct())
                .groupBy(*keys).agg(F.count_distinct("product").alias("n_products")))
    grid = itemsets.sparkSession.createDataFrame(
        [tuple(map(float, row)) for row in itertools.product(*lists.values())], ", ".join(f"{key} double" for key in keys))
    return (grid.join(sets, "min_support", "left").join(counts, keys, "left").join(products, keys, "left")
            .na.fill(0, ["n_itemsets", "n_rules", "n_products"])
            .select(*keys, "n_itemsets", "n_rules", "n_products", "top_lift"))
