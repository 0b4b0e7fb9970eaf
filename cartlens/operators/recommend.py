"""Rule-based recommendation for whole tables of baskets.

Matching is an equi-join on a shared lower-cased product: baskets and rule
antecedents are both exploded to one row per product. A (basket, rule) pair that
shares several products is kept once, on the row of its smallest shared product,
so deduplication needs no shuffle. The rule side is bounded by the mining
thresholds and is broadcast when its measured size allows, so matching itself
does not shuffle the baskets.

Among offers of equal coverage the order of the rules is always the same, so every rule gets its place in
that order once. An offer is then one number, and a partial aggregate finds the best one per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.cleaning import lower_set
from cartlens.functions.joins import broadcast_limit, sized_broadcast
from cartlens.functions.numeric import round_half_even
from cartlens.functions.ranking import with_global_rank


_PLACE_BITS = 32


def _rule_side(rules: DataFrame) -> DataFrame:
    """Rules with lower-cased sets and their ``place`` among offers of equal coverage, from 0."""
    rows = rules.select("antecedents", "consequents", "confidence", "lift",
                        lower_set(F.col("antecedents")).alias("a_set"),
                        lower_set(F.col("consequents")).alias("c_set"))
    return with_global_rank(rows, [F.col("lift").desc(), F.col("confidence").desc(), F.col("a_set").asc(), F.col("c_set").asc(),
                                   F.col("antecedents").asc(), F.col("consequents").asc()], "place", start=0)


def match_rules(baskets: DataFrame, rules: DataFrame, n_rules: int | None = None,
                key: str = "basket_id", basket_set: str | None = None, with_plan: bool = False, keep: tuple[str, ...] = ()):
    """Every (basket, rule) whose lower-cased antecedent shares a product with the basket.

    ``baskets`` has ``key`` and ``items`` (or an already lower-cased ``basket_set``
    column). Output: key, antecedents, consequents, coverage, confidence, lift,
    plus ``b_set``, ``a_set``, ``c_set`` and ``place`` for ranking, and the columns
    ``keep`` of ``baskets``. With ``with_plan`` it
    returns ``(matches, broadcast)``, telling whether the rule side was
    broadcast (so the basket side kept its partitioning).
    """
    if n_rules is None:
        n_rules = rules.count()
    b_set = F.col(basket_set) if basket_set else lower_set(F.col("items"))
    b = baskets.select(key, b_set.alias("b_set"), *keep)
    b_exp = b.select(key, "b_set", *keep, F.explode("b_set").alias("item"))
    r = _rule_side(rules)
    r_exp = r.select("*", F.explode("a_set").alias("item")).persist()
    # The exploded rule side (one row per antecedent product) is counted before
    # it may be broadcast.
    n_exp = r_exp.count()
    broadcast = n_exp <= broadcast_limit(rules)
    joined = b_exp.join(sized_broadcast(r_exp, n_exp), "item")
    shared = F.array_intersect("b_set", "a_set")
    matches = (joined.where(F.col("item") == F.array_min(shared))
               .select(key, "antecedents", "consequents",
                       (F.size(shared) / F.size("a_set")).alias("coverage"),
                       "confidence", "lift", "b_set", "a_set", "c_set", "place", *keep))
    return (matches, broadcast) if with_plan else matches


def rank_offers(matches: DataFrame, key: str = "basket_id", top_n=5,
                repartition: bool = False) -> DataFrame:
    """Best rule per (key, product), then the top ``top_n`` products per key.

    ``top_n`` is an int or a column (a per-row limit). Returns key, rank, product,
    coverage, confidence (3 places), lift (2 places), rule (whole lower-cased
    antecedent joined by ', ').
    """
    # Smaller is better: what is missing of full coverage, then the rule's place.
    missing = F.round((1 - F.col("coverage")) * 1e9).cast("long")
    offer = F.shiftleft(missing, _PLACE_BITS) + F.col("place")
    limit = [] if isinstance(top_n, int) else [top_n.alias("_limit")]
    facts = F.struct("coverage", "confidence", "lift", "a_set", "c_set")
    offers = matches.select(key, offer.alias("_offer"), facts.alias("_facts"), *limit, F.explode(F.array_except("c_set", "b_set")).alias("product"))
    if repartition:
        offers = offers.repartition(key)
    best = (offers.groupBy(key, "product", *(["_limit"] if limit else []))
            .agg(F.min_by("_facts", "_offer").alias("_facts"), F.min("_offer").alias("_offer")))
    # Offers order the products by themselves, so callers that need only the products never carry the facts along.
    ranked = (best.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("_offer", "product")).cast("int"))
              .where(F.col("rank") <= (F.col("_limit") if limit else F.lit(top_n))))
    return ranked.select(key, "rank", "product", "_facts.coverage",
                         round_half_even(F.col("_facts.confidence"), 3).alias("confidence"),
                         round_half_even(F.col("_facts.lift"), 2).alias("lift"),
                         F.array_join("_facts.a_set", ", ").alias("rule"))


def recommend(baskets: DataFrame, rules: DataFrame, top_n: int = 5, n_rules: int | None = None,
              key: str = "basket_id", basket_set: str | None = None) -> DataFrame:
    """Top ``top_n`` products to suggest for every basket, best rule per product."""
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    if n_rules is None:
        n_rules = rules.count()
    matches, broadcast = match_rules(baskets, rules, n_rules, key=key, basket_set=basket_set, with_plan=True)
    return rank_offers(matches, key=key, top_n=top_n, repartition=not broadcast)


def validate_requests(requests: DataFrame, default_top_n: int = 5) -> DataFrame:
    """One row per distinct request_id with its cleaned basket, limit and a verdict.

    ``basket`` is the posted products stripped, lower-cased, null and blank
    entries dropped. A request is rejected when its basket is empty or its
    limit is below 1.
    """
    req = requests.dropDuplicates(["request_id"])
    return req.select(
        "request_id", "requested_at",
        lower_set(F.coalesce(F.col("products"), F.array().cast("array<string>"))).alias("basket"),
        F.coalesce(F.col("top_n"), F.lit(default_top_n)).alias("limit")
    ).withColumn("rejected_reason",
                 F.when(F.size("basket") == 0, F.lit("empty basket"))
                 .when(F.col("limit") < 1, F.lit("top_n below 1")))


def answer_requests(valid: DataFrame, rules: DataFrame, n_rules: int | None = None) -> DataFrame:
    """Answers for the accepted rows of ``validate_requests``."""
    if n_rules is None:
        n_rules = rules.count()
    accepted = valid.where(F.col("rejected_reason").isNull())
    matches, broadcast = match_rules(accepted, rules, n_rules, key="request_id", basket_set="basket",
                                     with_plan=True, keep=("limit",))
    return rank_offers(matches, key="request_id", top_n=F.col("limit"), repartition=not broadcast)


def top_antecedent_seed(rules: DataFrame) -> DataFrame:
    """One row: the lower-cased product in the most rule antecedents, and that count."""
    counts = (rules.select(F.explode(lower_set(F.col("antecedents"))).alias("seed_product"))
              .groupBy("seed_product").agg(F.count(F.lit(1)).alias("seed_rules")))
    return counts.orderBy(F.col("seed_rules").desc(), F.col("seed_product").asc()).limit(1)


def recommend_for_top_antecedent(rules: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend for a basket holding only the most common antecedent product."""
    seed = top_antecedent_seed(rules)
    basket = seed.select(F.lit(0).cast("long").alias("basket_id"), F.array("seed_product").alias("b_set"))
    recs = recommend(basket, rules, top_n, key="basket_id", basket_set="b_set")
    return (seed.crossJoin(recs)
            .select("seed_product", "seed_rules", "rank", "product", "coverage", "confidence", "lift", "rule"))


def hide_last_items(baskets: DataFrame) -> DataFrame:
    """Each basket without its last item, and that item lower-cased as ``hidden``."""
    return baskets.select(
        "basket_id",
        F.lower(F.element_at("items", -1)).alias("hidden"),
        F.slice("items", 1, F.size("items") - 1).alias("items"))


def rule_suggestions(tests: DataFrame, rules: DataFrame, top_n: int = 5) -> DataFrame:
    """``basket_id, suggested``: the products that the rules offer each basket; none gives no row."""
    n_rules = rules.count()
    if n_rules == 0:
        recs = tests.select("basket_id").limit(0).withColumn("product", F.lit(None).cast("string"))
    else:
        recs = recommend(tests, rules, top_n, n_rules=n_rules)
    return recs.groupBy("basket_id").agg(F.collect_list("product").alias("suggested"))


def hit_rate(tests: DataFrame, suggestions: DataFrame) -> DataFrame:
    """One row: n_test, n_answered, n_hits (the hidden item is among the suggested ones) and hit_rate."""
    scored = tests.join(suggestions, "basket_id", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("suggested").alias("n_answered"),
        F.count(F.when(F.array_contains(F.col("suggested"), F.col("hidden")), True)).alias("n_hits"),
    ).withColumn("hit_rate", F.coalesce(F.try_divide(F.col("n_hits").cast("double"), F.col("n_test")), F.lit(0.0)))


def holdout_hit_rate(train_rules: DataFrame, test_baskets: DataFrame, top_n: int = 5) -> DataFrame:
    """Hide each test basket's last item, recommend from the rest, and count hits.

    ``test_baskets`` holds baskets of two or more items.
    """
    tests = hide_last_items(test_baskets)
    return hit_rate(tests, rule_suggestions(tests, train_rules, top_n))
