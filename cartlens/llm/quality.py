"""Choose training documents by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are counted: one over target texts
(known to be good) and one over all texts. A document's log importance weight is the sum of the
log ratios of its n-grams. Adding Gumbel noise to the log weights and keeping the largest sums
draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.ranking import with_global_rank
from cartlens.llm.tables import broadcast_if_small, saved, summed_counts
from cartlens.llm.text_arrays import block_words, blocks, mix, shingles

BUCKETS = 1 << 15
KEPT_SHARE = 0.8
SEED = 11
_SHIFT = np.uint64(64 - 15)


def _grams(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a block's words and word pairs, and the text each belongs to."""
    words, bounds = block_words(block)
    pairs, pair_bounds = shingles(words, bounds, 2)
    owner = np.concatenate([np.repeat(np.arange(len(block)), np.diff(b)) for b in (bounds, pair_bounds)])
    return (mix(np.concatenate([words, ~pairs])) >> _SHIFT).astype(np.int64), owner


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Log of each bucket's probability in the target texts over that in all texts.

    Counts cover every document; one is added to each bucket. Without target texts all ratios are 0.
    """
    ids = saved(target_ids.select(F.col("doc_id").alias("_target")).where("_target is not null").distinct(), "target-ids")
    marked = docs.join(broadcast_if_small(ids, row_bytes=16), F.col("doc_id") == F.col("_target"), "left")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(2 * BUCKETS, dtype=np.int64)
        target = np.array(batch.column("is_target"), dtype=bool)
        for first, block in blocks(batch.column("text").to_pylist()):
            buckets, owner = _grams(block)
            total += np.bincount(buckets + BUCKETS * target[first + owner], minlength=2 * BUCKETS)
        return total

    counts = summed_counts(marked.select("text", F.col("_target").isNotNull().alias("is_target")), count, 2 * BUCKETS)
    other, target = counts.reshape(2, BUCKETS)
    if not target.any():
        return np.zeros(BUCKETS)
    share = lambda c: np.log((c + 1) / (c.sum() + BUCKETS))
    return share(target) - share(target + other)


def resample(docs: DataFrame, target_ids: DataFrame, kept_share: float = KEPT_SHARE, seed: int = SEED) -> DataFrame:
    """Rows of (doc_id, n_grams, log_weight, draw_rank, selected), one per row of ``docs``.

    ``selected`` marks the ``kept_share`` of rows with the largest noisy weights. Null and empty
    texts have log weight 0. Noise depends on doc_id, text and ``seed`` only, so reruns agree and
    repeated rows are adjacent in rank.
    """
    sent = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, target_ids))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [np.empty(0, dtype=np.int64)], [np.empty(0)]
            for _, block in blocks(batch.column("text").to_pylist()):
                buckets, owner = _grams(block)
                sizes.append(np.bincount(owner, minlength=len(block)))
                weights.append(np.bincount(owner, weights=sent.value[buckets], minlength=len(block)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "draw": batch.column("draw"),
                                              "n_grams": pa.array(np.concatenate(sizes), pa.int64()),
                                              "log_weight": pa.array(np.concatenate(weights), pa.float64())})

    draw = F.xxhash64("doc_id", F.coalesce("text", F.lit("")), F.lit(seed))
    rows = saved(docs.select(F.col("doc_id").cast("long"), draw.alias("draw"), "text").mapInArrow(
        weigh, "doc_id long, draw long, n_grams long, log_weight double"), "importance-weights")
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / 2.0 ** 53
    noisy = rows.withColumn("_key", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = with_global_rank(noisy, [F.desc("_key"), F.col("doc_id"), F.col("draw")], "draw_rank", rank_type="long")
    return ranked.select("doc_id", "n_grams", "log_weight", "draw_rank",
                         (F.col("draw_rank") <= F.lit(round(kept_share * rows.count()))).alias("selected"))
