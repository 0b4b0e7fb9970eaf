"""Frequent itemsets and association rules, mined level by level on Spark.

The miner follows Agrawal and Srikant's level-wise scheme, expressed as
DataFrame operations:

1. Count single products (explode + partial aggregate) and keep the frequent ones.
2. Remove infrequent products from every basket and merge baskets with the same
   remaining set into one weighted row. At scale this shrinks the input by
   orders of magnitude, and a set held by a third of all baskets is still one row.
3. Level k+1 extends each frequent k-set found in a weighted basket by the
   basket's later products, sums weights per candidate, and keeps candidates that
   reach the minimum count. Only occurrences of frequent sets are carried to the
   next level (a semi-join against that level's frequent sets).

No basket is truncated; long baskets only cost their own candidates. Sets of any length are grown from
projected baskets instead (``Miner._grown``), so that long sets do not cost every subset of every basket.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.joins import sized_broadcast

ITEMSET_COLUMNS = ["itemsets", "n_items", "freq", "support"]
RULE_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift",
                "antecedent_support", "consequent_support"]
# Products of a projection whose selections are listed in one step; longer ones grow product by product.
MAX_SELECTED = 20
METRIC_COLUMNS = ["leverage", "conviction", "zhangs_metric", "jaccard", "certainty", "kulczynski"]


def weighted_baskets(baskets: DataFrame) -> DataFrame:
    """One row per distinct item set: ``items`` (sorted), ``n_items``, ``weight``."""
    return (baskets.select(F.sort_array(F.array_distinct("items")).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
            .select("items", F.size("items").cast("int").alias("n_items"), "weight"))


class Miner:
    """Mines one table of baskets at one or more support levels.

    ``group_cols`` mines every group (a store, a month) separately but in one
    distributed plan: counts are keyed by group and itemset, and each group's
    basket count sets its own threshold. The basket counts and single-product
    counts are computed once and reused by every call, so trying several
    support levels costs one pass each over the compact weighted table.
    """

    def __init__(self, baskets: DataFrame, group_cols: list[str] | None = None, reliable: bool = False,
                 weight_col: str | None = None):
        """``baskets`` has ``basket_id`` and ``items``; with ``weight_col`` each row
        stands for that many baskets with the same items (as ``weighted_baskets``
        returns), and ``items`` itself is the row key."""
        self.spark = baskets.sparkSession
        self.group_cols = list(group_cols or [])
        g = self.group_cols
        key = F.col("basket_id") if weight_col is None else F.col("items")
        weight = F.lit(1).cast("long") if weight_col is None else F.col(weight_col).cast("long")
        self.baskets = baskets.select(key.alias("_key"), *g, F.array_distinct("items").alias("items"),
                                      weight.alias("_w"))
        self.reliable = reliable
        self._cached: list[DataFrame] = []
        self.item_counts = self._keep(self.baskets.select(*g, "_w", F.explode("items").alias("item"))
                                      .groupBy(*g, "item").agg(F.sum("_w").alias("freq")))
        if g:
            self.group_sizes = self._keep(self.baskets.groupBy(*g).agg(F.sum("_w").alias("n")))
            self.n_groups = self.group_sizes.count()
            self.n_baskets = None
        else:
            self.n_baskets = int(self.baskets.agg(F.coalesce(F.sum("_w"), F.lit(0))).first()[0])
            self.group_sizes = None
            self.n_groups = 1

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise an intermediate: a reliable checkpoint for long loops, else a cache."""
        if self.reliable:
            out = df.checkpoint(eager=True)
        else:
            out = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(out)
        return out

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached = []

    def _with_n(self, df: DataFrame) -> DataFrame:
        """Attach the basket count ``n`` of each row's group."""
        if not self.group_cols:
            return df.withColumn("n", F.lit(self.n_baskets).cast("long"))
        return df.join(sized_broadcast(self.group_sizes, self.n_groups), self.group_cols)

    def _frequent(self, counts: DataFrame, min_support: float) -> DataFrame:
        return self._with_n(counts).where(F.col("freq") / F.col("n") >= F.lit(float(min_support)))

    def _pruned_weighted(self, frequent_items: DataFrame, n_frequent: int) -> DataFrame:
        """Baskets reduced to frequent products and merged into weighted sets of two or more."""
        g = self.group_cols
        occ = self.baskets.select("_key", *g, "_w", F.explode("items").alias("item"))
        kept = occ.join(sized_broadcast(frequent_items.select(*g, "item"), n_frequent), [*g, "item"], "left_semi")
        # Only frequent products are regrouped; baskets are laid out by basket_id already.
        sets = kept.groupBy("_key", *g).agg(F.sort_array(F.collect_list("item")).alias("items"),
                                            F.first("_w").alias("_w"))
        return (sets.where(F.size("items") >= 2)
                .groupBy(*g, "items").agg(F.sum("_w").alias("weight")))

    def _grown(self, weighted: DataFrame, min_support: float) -> list[DataFrame]:
        """All frequent sets of two or more products, by pattern growth.

        For every frequent set the baskets that hold it are kept as projections: the products after its last
        one, without those too rare beside the set. Equal projections are one weighted row, so a level costs
        what its different projections cost, not the number of baskets. A set with a single projection is
        finished at once: every selection of that projection's products is exactly as frequent as the whole.
        """
        key = [*self.group_cols, "itemset"]

        def merged(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*key, "rest").agg(F.sum("weight").alias("weight"))

        def projected(rows: DataFrame, items: str, head) -> DataFrame:
            """Each set (``head``) with one more product of ``items``, and the products behind that one."""
            longer = rows.select(*rows.columns, F.posexplode(items).alias("_at", "_item")).where(F.col("_at") < F.size(items) - 1)
            return merged(longer.select(*self.group_cols, F.concat(head, F.array("_item")).alias("itemset"),
                                        F.expr(f"slice({items}, _at + 2, size({items}))").alias("rest"), "weight"))

        found = []
        level = self._keep(projected(weighted, "items", F.expr("cast(array() as array<string>)")))
        while True:
            counts = level.select(*key, "weight", F.explode("rest").alias("item")).groupBy(*key, "item").agg(F.sum("weight").alias("freq"))
            counts = self._keep(self._frequent(counts, min_support).drop("n"))
            n_found = counts.count()
            if n_found == 0:
                return found
            found.append(counts.select(*self.group_cols, F.concat("itemset", F.array("item")).alias("itemsets"), "freq"))
            # At most one row per frequent set, holding products that are frequent beside it.
            partners = counts.groupBy(*key).agg(F.collect_set("item").alias("partners"))
            kept = self._keep(merged(level.join(sized_broadcast(partners, n_found), key)
                                     .withColumn("rest", F.array_intersect("rest", "partners"))
                                     .where(F.size("rest") >= 2)))
            single = (kept.groupBy(*key).agg(F.count(F.lit(1)).alias("ways"), F.first("rest").alias("rest"), F.first("weight").alias("freq"))
                      .where((F.col("ways") == 1) & (F.size("rest") <= MAX_SELECTED)))
            single = self._keep(single)
            found.append(self._frequent(single, min_support).select(*key, "freq", "rest", F.explode(F.expr("sequence(1L, shiftleft(1L, size(rest)) - 1)")).alias("mask"))
                         .where(F.bit_count("mask") >= 2)
                         .select(*self.group_cols, F.expr("concat(itemset, filter(rest, (x, i) -> getbit(mask, i) = 1))").alias("itemsets"), "freq"))
            open_sets = kept.join(single.select(*key), key, "left_anti")
            level = self._keep(projected(open_sets, "rest", F.col("itemset")))

    def itemsets(self, min_support: float, max_len: int | None = 3) -> DataFrame:
        """Frequent itemsets: ``[group...], itemsets, n_items, freq, support, n``."""
        g = self.group_cols
        level1 = self._keep(self._frequent(self.item_counts, min_support))
        n1 = level1.count()
        levels = [level1.select(*g, F.array("item").alias("itemsets"), "freq")]
        if n1 >= 2 and max_len is None:
            levels += self._grown(self._keep(self._pruned_weighted(level1, n1)), min_support)
        elif n1 >= 2 and max_len >= 2:
            weighted = self._keep(self._pruned_weighted(level1, n1))
            occ = weighted.select(*g, "items", "weight", F.posexplode("items").alias("last", "item")) \
                .select(*g, "items", "weight", F.array("item").alias("itemset"), "last")
            k = 1
            while k < max_len:
                ext = (occ.where(F.col("last") < F.size("items") - 1)
                       .select(*g, "items", "weight", "itemset",
                               F.explode(F.sequence(F.col("last") + 1, F.size("items") - 1)).alias("pos"))
                       .select(*g, "items", "weight",
                               F.concat("itemset", F.array(F.element_at("items", F.col("pos") + 1))).alias("itemset"),
                               F.col("pos").alias("last")))
                # A set can only be frequent when it stays so without any one of its products. The last
                # was just added; the others are tested before anything is counted.
                for left_out in range(1, k + 1) if k > 1 else ():
                    part = F.concat(F.slice("itemset", 1, left_out - 1), F.slice("itemset", left_out + 1, k))
                    known = sized_broadcast(counts.select(*g, F.col("itemset").alias("_part")), n_level)
                    ext = ext.withColumn("_part", part).join(known, [*g, "_part"], "left_semi").drop("_part")
                counts = ext.groupBy(*g, "itemset").agg(F.sum("weight").alias("freq"))
                counts = self._keep(self._frequent(counts, min_support).drop("n"))
                n_level = counts.count()
                if n_level == 0:
                    break
                levels.append(counts.select(*g, F.col("itemset").alias("itemsets"), "freq"))
                k += 1
                if k >= max_len:
                    break
                occ = self._keep(ext.join(sized_broadcast(counts.select(*g, "itemset"), n_level),
                                          [*g, "itemset"], "left_semi"))
        out = levels[0]
        for lv in levels[1:]:
            out = out.unionByName(lv)
        out = self._with_n(out)
        return out.select(*g, "itemsets", F.size("itemsets").cast("int").alias("n_items"),
                          F.col("freq").cast("long").alias("freq"),
                          (F.col("freq") / F.col("n")).alias("support"), "n")


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.003, max_len: int | None = 3,
                      reliable: bool | None = None) -> DataFrame:
    """All sets of 1..``max_len`` products with support >= ``min_support`` (None: any length)."""
    if reliable is None:
        reliable = max_len is None
    return Miner(baskets, reliable=reliable).itemsets(min_support, max_len).drop("n")


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2, min_lift: float = 1.5,
                      n_itemsets: int | None = None, group_cols: list[str] | None = None) -> DataFrame:
    """Every split of a frequent set into antecedent and consequent passing both bounds.

    ``itemsets`` carries ``n``, the basket count its supports are relative to.
    Splits are bit masks 1..2^k-2 over the sorted set, so consequents may hold
    several products. Both sides' counts come from two equi-joins back to the
    itemset table (broadcast when its measured size allows). Confidence and lift
    are one division of exact counts each, so a rule exactly on a bound is kept.
    """
    g = list(group_cols or [])
    lookup = itemsets.select(*g, F.col("itemsets").alias("side"), F.col("freq").alias("side_freq"))
    lookup = sized_broadcast(lookup, n_itemsets)
    splits = (itemsets.where(F.col("n_items") >= 2)
              .select(*g, "itemsets", "n", F.col("freq").alias("f_s"),
                      F.explode(F.sequence(F.lit(1).cast("long"), F.expr("shiftleft(1L, n_items) - 2")))
                      .alias("mask"))
              .select(*g, "f_s", "n",
                      F.expr("filter(itemsets, (x, i) -> getbit(mask, i) = 1)").alias("antecedents"),
                      F.expr("filter(itemsets, (x, i) -> getbit(mask, i) = 0)").alias("consequents")))
    a = lookup.select(*g, F.col("side").alias("antecedents"), F.col("side_freq").alias("f_a"))
    c = lookup.select(*g, F.col("side").alias("consequents"), F.col("side_freq").alias("f_c"))
    n = F.col("n").cast("double")
    joined = splits.join(a, [*g, "antecedents"]).join(c, [*g, "consequents"])
    confidence = F.col("f_s").cast("double") / F.col("f_a").cast("double")
    lift = (F.col("f_s").cast("double") * n) / (F.col("f_a").cast("double") * F.col("f_c").cast("double"))
    return (joined
            .select(*g, "antecedents", "consequents",
                    (F.col("f_s") / n).alias("support"), confidence.alias("confidence"), lift.alias("lift"),
                    (F.col("f_a") / n).alias("antecedent_support"), (F.col("f_c") / n).alias("consequent_support"))
            .where((F.col("confidence") >= F.lit(float(min_confidence))) & (F.col("lift") >= F.lit(float(min_lift)))))


def rule_metrics(rules: DataFrame) -> DataFrame:
    """Add leverage, conviction, Zhang's metric, Jaccard, certainty and Kulczynski."""
    s, a, c, q = (F.col("support"), F.col("antecedent_support"), F.col("consequent_support"),
                  F.col("confidence"))
    zhang_den = F.greatest(s * (1 - a), a * (c - s))
    return rules.select(
        *rules.columns,
        (s - a * c).alias("leverage"),
        F.when(q >= 1.0, F.lit(float("inf"))).otherwise((1 - c) / (1 - q)).alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0)).otherwise((s - a * c) / zhang_den).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(c >= 1.0, F.lit(0.0)).otherwise((q - c) / (1 - c)).alias("certainty"),
        ((s / a + s / c) / 2).alias("kulczynski"),
    )


def mine_rules(baskets: DataFrame, min_support: float = 0.003, min_confidence: float = 0.2,
               min_lift: float = 1.5, max_len: int | None = 3, group_cols: list[str] | None = None) -> DataFrame:
    """Itemsets and rules in one call (per group when ``group_cols`` is given)."""
    miner = Miner(baskets, group_cols=group_cols)
    itemsets = miner._keep(miner.itemsets(min_support, max_len))
    return association_rules(itemsets, min_confidence, min_lift, itemsets.count(), group_cols)


FALLBACK_SUPPORTS = (0.002, 0.001, 0.0005)


def adaptive_mining(baskets: DataFrame, min_support: float = 0.003, min_confidence: float = 0.2,
                    min_lift: float = 1.5, max_len: int | None = 3,
                    fallback=FALLBACK_SUPPORTS, miner: Miner | None = None):
    """Mine rules, lowering the support step by step until some rule appears.

    Returns ``(rules, support_used, itemsets)``; the rules carry a ``support_used``
    column. Confidence and lift are never relaxed. Steps at or above the requested
    support cannot add rules and are skipped. When no attempt yields a rule the
    last attempt's (empty) rules are returned.
    """
    miner = miner or Miner(baskets)
    attempts = [min_support] + [s for s in fallback if s < min_support]
    rules = itemsets = None
    used = None
    for support in attempts:
        itemsets = miner._keep(miner.itemsets(support, max_len))
        n_sets = itemsets.count()
        rules = miner._keep(association_rules(itemsets, min_confidence, min_lift, n_sets))
        used = support
        if not rules.isEmpty():
            break
    return rules.withColumn("support_used", F.lit(float(used))), used, itemsets
