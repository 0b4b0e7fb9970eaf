"""Document fingerprints: bottom-k sketches of word-shingle hashes, as column expressions.

A fingerprint is the sorted array of the k smallest distinct 64-bit hashes of a text's runs
of five words. The fingerprint of a whole follows from those of its parts (``merge``), and two
fingerprints estimate resemblance, containment and the number of distinct shingles. Up to k
distinct shingles all answers are exact; beyond that the standard error of a resemblance r is
about sqrt(r * (1 - r) / k).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_MAX_LONG = (1 << 63) - 1


def with_fingerprint(docs: DataFrame, text: str, out: str, n: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> DataFrame:
    """Add the fingerprint of column ``text`` as array<long> ``out``.

    Words are the runs between white space. A text of fewer than n words is one shingle; null
    and blank texts have an empty fingerprint. The steps are separate projections, so each
    array is built once per row.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    run = lambda i: F.xxhash64(*(F.get("_words", i + j) for j in range(n)))
    starts = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.greatest(F.size("_words") - n, F.lit(0))))
    return (docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_runs", F.coalesce(F.transform(starts, run), F.array().cast("array<bigint>")))
            .withColumn(out, F.slice(F.sort_array(F.array_distinct("_runs")), 1, k))
            .drop("_words", "_runs"))


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Fingerprint of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sets."""
    union = merge(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_count(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles, from the k-th smallest hash."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    shared = resemblance(a, b, k) * distinct_count(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_count(a, k)))


def as_string(fingerprint: Column) -> Column:
    return F.array_join(fingerprint.cast("array<string>"), ",")


def _bounds_reached(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))))
    table = F.array(*map(F.lit, bounds))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def next_document_window(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Lay ``docs`` out so that ``F.lead`` over the returned window sees the next larger doc_id.

    After the last document comes the first. Rows without doc_id come last, and equal doc_ids are
    ordered by a hash of the text. Ids are cut into ranges of about equal numbers of rows, and every
    range also gets the first row of the range after it (``_copy`` is true; drop those rows after
    the window), so one shuffle suffices and no task needs more than its ranges.
    """
    spark = docs.sparkSession
    n = min(1 << 14, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG)))
    cuts = docs.agg(F.percentile_approx("_key", [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else []
    # The first key of every range that has rows: one row per range.
    ranges = docs.withColumn("_range", _bounds_reached(F.col("_key"), sorted(set(cuts or [])))).groupBy("_range").agg(F.min("_key").alias("first"))
    firsts = sorted(r["first"] for r in ranges.collect())
    last = max(len(firsts) - 1, 0)
    rows = docs.withColumn("_range", _bounds_reached(F.col("_key"), firsts[1:]))
    is_first = F.col("_key").isin(firsts) if firsts else F.lit(False)
    before = F.when(F.col("_range") == 0, F.lit(last)).otherwise(F.col("_range") - 1)
    rows = (rows.withColumn("_copy", F.explode(F.when(is_first, F.array(F.lit(False), F.lit(True)))
                                               .otherwise(F.array(F.lit(False)))))
            .withColumn("_range", F.when(F.col("_copy"), before).otherwise(F.col("_range")))
            .repartition("_range"))
    return rows, Window.partitionBy("_range").orderBy("_copy", "_key", F.xxhash64("text"))
