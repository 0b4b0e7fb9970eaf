"""Composed jobs: saved-rule management, result round trips, the full analysis run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import profile
from cartlens.operators import recommend as rec
from cartlens.operators.mining import RULE_COLUMNS, Miner, adaptive_mining, rule_metrics
from cartlens.operators.rules import top_rules
from cartlens.plans.common import MAX_LEN, MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT, baskets, mined, raw_rows
from cartlens.plans.segment_jobs import K_RANGE, MIN_FREQUENCY, basket_vectors, segments_from_vectors
from cartlens.session import checkpoint_root, new_work_path, path_exists
from cartlens.sources import csv_lines, results
from cartlens.sources.csv_files import read_csv_files
from cartlens.sources.feed import BASKET_COLUMNS, clean_feed
from cartlens.sources.tables import read_table
from cartlens.sources.versions import current_version, save_version

ENSURED_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift", "leverage", "conviction"]


def mine_rules_with_fallback(basket_table: DataFrame, miner: Miner | None = None, min_support: float = MIN_SUPPORT,
                             min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT):
    """Adaptive mining with the extra rule metrics."""
    rules, used, itemsets = adaptive_mining(basket_table, min_support, min_confidence, min_lift, MAX_LEN,
                                            miner=miner)
    return rule_metrics(rules.drop("support_used")), used, itemsets


def ensure_rules(spark: SparkSession, basket_table: DataFrame, rules_path: str, refresh: bool = False,
                 **thresholds: float) -> DataFrame:
    """The saved rule table at ``rules_path``, mined (with support fallback) and saved when absent.

    A saved table is trusted whatever thresholds it was mined with; ``refresh`` re-mines and replaces it.
    Until the new rules are complete the old ones stay readable (see ``versions``). A path that holds only
    a broken-off table raises an error. ``thresholds`` are those of ``mine_rules_with_fallback``.
    """
    if not refresh and path_exists(spark, rules_path):
        if current_version(spark, rules_path) is None:
            raise ValueError(f"the rule table at {rules_path} is incomplete; pass refresh=True to replace it")
        return results.read_rules(spark, rules_path)
    rules, _, _ = mine_rules_with_fallback(basket_table, **thresholds)
    save_version(rules, rules_path)
    return results.read_rules(spark, rules_path)


def compare_rules(saved: DataFrame, computed: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """One row reconciling two rule tables by (antecedents, consequents)."""
    key = ["antecedents", "consequents"]
    s = saved.select(*key, *[F.col(c).alias(f"s_{c}") for c in ("support", "confidence", "lift")],
                     F.lit(True).alias("in_s"))
    c = computed.select(*key, *[F.col(x).alias(f"c_{x}") for x in ("support", "confidence", "lift")],
                        F.lit(True).alias("in_c"))
    j = s.join(c, key, "full_outer")

    def differs(m):
        a, b = F.col(f"s_{m}"), F.col(f"c_{m}")
        return F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))

    both = F.col("in_s").isNotNull() & F.col("in_c").isNotNull()
    out = j.agg(
        F.count("in_s").alias("n_saved"), F.count("in_c").alias("n_computed"),
        F.count(F.when(F.col("in_c").isNull(), True)).alias("n_only_saved"),
        F.count(F.when(F.col("in_s").isNull(), True)).alias("n_only_computed"),
        F.count(F.when(both & (differs("support") | differs("confidence") | differs("lift")), True))
        .alias("n_metric_mismatch"))
    return out.withColumn("consistent", (F.col("n_only_saved") == 0) & (F.col("n_only_computed") == 0)
                          & (F.col("n_metric_mismatch") == 0))


def ensure_rules_job(spark: SparkSession, data_dir: str, rules_path: str | None = None,
                     refresh: bool = False, **thresholds: float) -> DataFrame:
    """Read or mine-and-save the rule table (a fresh path under the checkpoint folder by default)."""
    rules_path = rules_path or new_work_path(spark, "rules")
    return ensure_rules(spark, baskets(spark, data_dir), rules_path, refresh, **thresholds).select(*ENSURED_COLUMNS)


def verify_rules(spark: SparkSession, data_dir: str, rules_path: str | None = None) -> DataFrame:
    """Reconcile the saved rules with rules mined now from the same baskets."""
    b = baskets(spark, data_dir)
    rules_path = rules_path or new_work_path(spark, "rules")
    saved = ensure_rules(spark, b, rules_path)
    computed, _, _ = adaptive_mining(b, MIN_SUPPORT, MIN_CONFIDENCE, MIN_LIFT, MAX_LEN)
    return compare_rules(saved, computed)


def itemsets_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save itemsets as a table and CSV export, read both back, check they agree."""
    itemsets = mined(spark, data_dir)[0].select("itemsets", "n_items", "freq", "support")
    out = new_work_path(spark, "itemsets")
    results.write_table(itemsets, f"{out}/table")
    table = results.read_itemsets(spark, f"{out}/table")
    results.write_itemsets_csv(itemsets, f"{out}/csv")
    csv = results.read_itemsets_csv(spark, f"{out}/csv")
    written = table.select("itemsets", "support")
    if not (written.exceptAll(csv).isEmpty() and csv.exceptAll(written).isEmpty()):
        raise ValueError("itemset CSV export does not read back as written")
    return table


def rules_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save rules with all metrics as a table and CSV export; read both back by name."""
    rules = rule_metrics(mined(spark, data_dir)[1])
    out = new_work_path(spark, "rules_round_trip")
    results.write_table(rules, f"{out}/table")
    table = results.read_rules(spark, f"{out}/table")
    results.write_rules_csv(rules, f"{out}/csv")
    csv = results.read_rules_csv(spark, f"{out}/csv").select(*table.columns)
    if table.exceptAll(csv).limit(1).count() or csv.exceptAll(table).limit(1).count():
        raise ValueError("rule CSV export does not read back as written")
    return table


def analyse_baskets(cleaned: DataFrame, out: str, min_frequency: int = MIN_FREQUENCY, k_range: tuple[int, int] = K_RANGE,
                    **thresholds: float) -> dict:
    """Profile, mine with fallback, rank, recommend, segment, save and verify; returns the summary's values.

    ``cleaned`` holds one row per basket with basket_id and items. The baskets, the itemset and rule tables and the
    product segments are written under ``out``, and the saved rules are compared with the mined ones.
    Without any rule the itemsets are those of the lowest support tried.
    """
    spark = cleaned.sparkSession
    checkpoint_root(spark)
    results.write_table(cleaned, f"{out}/baskets")
    b = results.read_table_at(spark, f"{out}/baskets").persist()
    summary = profile.basket_summary(b).first()
    miner = Miner(b)
    rules, used, itemsets = mine_rules_with_fallback(b, miner, **thresholds)
    results.write_table(itemsets.select("itemsets", "n_items", "freq", "support"), f"{out}/itemsets")
    rules = rules.persist()
    n_rules = rules.count()
    results.write_table(rules, f"{out}/rules")
    verified = compare_rules(results.read_rules(spark, f"{out}/rules"), rules).first()["consistent"]
    top = top_rules(rules, 1).first() if n_rules else None
    suggestions = rec.recommend_for_top_antecedent(rules, 5).collect() if n_rules else []
    segments = segments_from_vectors(*basket_vectors(b, min_frequency), k_range=k_range)
    results.write_table(segments, f"{out}/segments")
    segment = results.read_table_at(spark, f"{out}/segments").select("n_clusters", "silhouette").first()
    row = {
        "n_baskets": int(summary["n_transactions"] or 0),
        "n_products": int(summary["n_unique_products"] or 0),
        "support_used": float(used) if n_rules else None,
        "n_itemsets": results.read_itemsets(spark, f"{out}/itemsets").count(),
        "n_rules": n_rules,
        "top_lift": float(top["lift"]) if top else None,
        "seed_product": suggestions[0]["seed_product"] if suggestions else None,
        "n_recommendations": len(suggestions),
        "n_segments": int(segment["n_clusters"]) if segment else 0,
        "silhouette": float(segment["silhouette"]) if segment else 0.0,
        "rules_verified": bool(verified),
    }
    rules.unpersist()
    miner.release()
    b.unpersist()
    return row


SUMMARY_SCHEMA = ("n_baskets bigint, n_products bigint, support_used double, n_itemsets bigint, n_rules bigint, "
                  "top_lift double, seed_product string, n_recommendations int, n_segments int, silhouette double, "
                  "rules_verified boolean")


def full_analysis_run(spark: SparkSession, data_dir: str, out_path: str | None = None, **parameters) -> DataFrame:
    """The whole analysis of the till feed (see ``analyse_baskets``), as a one-row summary."""
    cleaned = clean_feed(raw_rows(spark, data_dir)).select(*BASKET_COLUMNS)
    row = analyse_baskets(cleaned, out_path or new_work_path(spark, "analysis"), **parameters)
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


def analyse_csv_lines(lines: DataFrame, out_path: str | None = None, **parameters) -> DataFrame:
    """The whole analysis of a CSV data set, given as records (source_file, line_no, line).

    All files are one data set. The summary also tells the number of files and of their rows without headers.
    """
    spark = lines.sparkSession
    cells = csv_lines.parse_lines(lines)
    headers = csv_lines.detect_headers(cells).where("is_header").count()
    n_files, n_rows = lines.select("source_file").distinct().count(), cells.count() - headers
    cleaned = csv_lines.ingest_csv_lines(lines).withColumn("basket_id", F.struct("source_file", "line_no"))
    row = analyse_baskets(cleaned, out_path or new_work_path(spark, "csv_analysis"), **parameters)
    return spark.createDataFrame([{"n_files": n_files, "n_rows": n_rows, **row}], f"n_files bigint, n_rows bigint, {SUMMARY_SCHEMA}")


def analyse_csv_files(spark: SparkSession, path: str, out_path: str | None = None, **parameters) -> DataFrame:
    """The whole analysis of the CSV files under ``path``, one basket per record."""
    return analyse_csv_lines(read_csv_files(spark, path), out_path, **parameters)


def csv_dataset_analysis(spark: SparkSession, data_dir: str, out_path: str | None = None, **parameters) -> DataFrame:
    """The whole analysis of the store exports' lines instead of the till feed."""
    return analyse_csv_lines(read_table(spark, data_dir, "basket_csv_lines"), out_path, **parameters)


__all__ = ["ensure_rules", "ensure_rules_job", "verify_rules", "compare_rules", "itemsets_round_trip",
           "rules_round_trip", "analyse_baskets", "full_analysis_run", "analyse_csv_lines", "analyse_csv_files",
           "csv_dataset_analysis", "RULE_COLUMNS"]
