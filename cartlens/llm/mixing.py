"""Mix sources to target weights by capped water-filling.

Every source has a weight and may be read at most ``max_epochs`` times. The wanted
total is split by weight; sources whose share is above their cap are clamped to it
and the excess is split again by weight among the rest, until no share is too high.
A document is then taken ``floor(epochs)`` times, and the fractional epoch is a
seeded sample of whole documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.tables import broadcast_if_small, saved

WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3.0
SEED = 17
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give the distinct sources the weights of ``cycle`` in turn, by code point, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(cycle)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), turn.cast("int") + 1).cast("double"))


def source_targets(sizes: DataFrame, total: Column | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Clamping goes by capacity per weight: once sources are sorted by it, the clamped ones
    are a prefix, so one pass of running sums finds the level that repeated clamping reaches.
    One row per source is involved, never documents. Sources without words get 0; if the caps
    cannot hold the total, every source stands at its cap.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = (Window.partitionBy().orderBy("_ratio", F.col("source").isNull(), "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    wanted = total if total is not None else F.sum("source_size").over(everything)
    rows = (sizes.withColumn("_cap", cap)
            .withColumn("_ratio", F.when(F.col("weight") > 0, F.col("_cap") / F.col("weight")).otherwise(F.lit(0.0)))
            .withColumn("_total", wanted.cast("double"))
            .withColumn("_full", F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("_cap"))).over(before), F.lit(0.0)))
            .withColumn("_left", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("_level", F.when(F.col("_left") > 0, (F.col("_total") - F.col("_full")) / F.col("_left"))))
    # The first source that its share does not fill sets the level for itself and all after it.
    level = F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct(
        "_ratio", F.col("source").isNull().alias("_null"), "source", "_level"))).over(everything)["_level"]
    return (rows.withColumn("_water", level)
            .withColumn("target", F.when(F.col("weight") <= 0, 0.0)
                        .otherwise(F.least(F.col("_cap"), F.coalesce(F.col("_water") * F.col("weight"), F.col("_cap")))))
            .drop("_cap", "_ratio", "_total", "_full", "_left", "_level", "_water"))


def _with_source(rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    other = other.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``repetitions`` and ``taken`` to every document.

    ``docs`` needs doc_id, text and source; ``weights`` (source, weight) defaults to the cycle
    5, 2, 1, and a source missing from it weighs 0. A null source is a source of its own. Empty and
    null texts have size 0. Rows that repeat doc_id and text are taken alike. Columns named as an
    added one are replaced.

    The fractional epoch takes documents in the order of a seeded hash until the source's remaining
    words are reached. The hash range is cut into 4,096 buckets: bucket sums (combined before the
    shuffle) show in which bucket a source's limit falls, and only that bucket is ranked row by row,
    so a source holding most rows never meets in one task.
    """
    added = ["size", "source_size", "target", "repetitions", "taken"]
    docs = docs.drop(*(c for c in docs.columns if c.lower() in added))
    draw = F.xxhash64(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")), F.lit(seed))
    sized = docs.withColumns({"size": word_count(F.col("text")), "_draw": draw})
    drawn = saved(sized.select("source", "size", "_draw"), "mixing-sizes")
    bucket = F.shiftright("_draw", 64 - _BUCKET_BITS)

    buckets = drawn.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_n"))
    sizes = buckets.groupBy("source").agg(F.sum("_n").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(sizes)
    else:
        known = weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight"))
        weighted = _with_source(sizes, known, "left").fillna(0.0, "weight")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (source_targets(weighted, max_epochs=max_epochs).drop("weight")
            .withColumn("_whole", F.floor(epochs + 1e-9))
            .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size")))

    # The limit falls in the first bucket that does not fit as a whole.
    running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    below = buckets.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    cut = (_with_source(below, plan).where(F.col("_before") + F.col("_n") > F.col("_rest"))
           .groupBy("source").agg(F.min(F.struct("_bucket", (F.col("_rest") - F.col("_before")).alias("_left"))).alias("_cut"))
           .select("source", "_cut.*"))
    order = Window.partitionBy("source").orderBy("_draw")
    # A document on the limit is taken when at least half of it fits.
    last = (_with_source(drawn, cut).where(bucket == F.col("_bucket"))
            .withColumn("_sum", F.sum("size").over(order))
            .groupBy("source")
            .agg(F.max(F.when(F.col("_sum") - F.col("size") / 2 <= F.col("_left"), F.col("_draw"))).alias("_last"),
                 F.first("_bucket").alias("_bucket")))
    start = F.shiftleft(F.col("_bucket"), 64 - _BUCKET_BITS)
    plan = saved(_with_source(plan, last, "left")
                 .select("source", "source_size", "target", "_whole", "_last", start.alias("_start")), "mixing-plan")
    # Without a document on the limit the bucket's start is the limit, and without a bucket all fit.
    extra = F.coalesce(F.col("_draw") <= F.col("_last"), F.col("_draw") < F.col("_start"), F.lit(True))
    return (_with_source(sized, broadcast_if_small(plan))
            # Documents without words fit any rest, also that of a source at its cap.
            .withColumn("repetitions", F.least(F.col("_whole") + extra.cast("long"), F.lit(math.ceil(max_epochs)).cast("long")))
            .withColumn("taken", F.col("repetitions") * F.col("size"))
            .drop("_draw", "_whole", "_last", "_start"))
