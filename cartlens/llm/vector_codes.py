"""Compress vectors to a few bytes: product quantization with exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in that
part's codebook. The codebooks are learnt by Lloyd's rounds. Between rounds most entries stand still,
so each part keeps its entry and the exact distance to it: while that entry has not moved, only the
moved ones can have come nearer and only they are compared. A part whose own entry moved is compared
with all of them again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.tables import broadcast_if_small, discard, saved, summed_counts

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer ``rows`` to all ``entries``."""
    largest = max(abs(rows).max(initial=0), abs(entries).max(initial=0))
    kind = np.float64 if 4 * rows.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64  # both exact, floats faster
    x, c = rows.astype(kind), entries.astype(kind)
    out = x @ (-2 * c.T)
    out += (x * x).sum(axis=1)[:, None]
    out += (c * c).sum(axis=1)
    return out


def _nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    far = squared_distances(rows, entries)
    best = far.argmin(axis=1)  # the first of equally near ones
    return best, far[np.arange(len(rows)), best].astype(np.int64)


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, assigned: np.ndarray,
             distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row and its distance, given those from before some entries ``moved``."""
    assigned, distance = assigned.astype(np.int64), distance.copy()
    again = moved[assigned]
    if again.any():
        assigned[again], distance[again] = _nearest(rows[again], entries)
    still, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(still) and len(active):
        best, near = _nearest(rows[still], entries[active])
        best = active[best]
        nearer = (near < distance[still]) | ((near == distance[still]) & (best < assigned[still]))
        assigned[still[nearer]], distance[still[nearer]] = best[nearer], near[nearer]
    return assigned, distance


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Scaled and floored vectors as (row, part, place in part), held where squared distances fit a long."""
    limit = math.isqrt((1 << 60) // max(vectors.shape[1], 1))
    scaled = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -limit, limit).astype(np.int64)
    missing = -vectors.shape[1] % parts
    return np.pad(scaled, ((0, 0), (0, missing))).reshape(len(vectors), parts, -1)


def _assign(rows: DataFrame, columns: list[str], codebooks: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Write the rows with each part's entry and distance; without ``moved`` they come as vectors."""
    sent = rows.sparkSession.sparkContext.broadcast((codebooks, moved))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, moved = sent.value
        parts = len(entries)
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            if moved is None:
                vectors = _integers(vectors, parts)
                found = [_nearest(vectors[:, p], entries[p]) for p in range(parts)]
            else:
                vectors = vectors.astype(np.int64).reshape(len(batch), parts, -1)
                before = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, parts)
                distance = _matrix(batch.column("distances"))
                found = [reassign(vectors[:, p], entries[p], moved[p], before[:, p], distance[:, p]) for p in range(parts)]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            flat = vectors.reshape(len(batch), -1).astype(np.int32)
            lists = [pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * a.shape[1], pa.array(a.ravel()))
                     for a in (flat, np.stack([f[1] for f in found], axis=1))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), lists[0], pa.array([c.tobytes() for c in codes], pa.binary()), lists[1]],
                [*columns, "vector", "code", "distances"])

    schema = rows.select(columns).schema
    schema = schema.add("vector", T.ArrayType(T.IntegerType())).add("code", "binary").add("distances", T.ArrayType(T.LongType()))
    table = saved(rows.mapInArrow(assign, schema), "vector-codes")
    sent.destroy()
    return table


def _means(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floored mean of its parts."""
    parts, entries, width = codebooks.shape

    def add(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _matrix(batch.column("vector")).reshape(len(batch), parts, width)
        codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, parts)
        sums = [[np.bincount(codes[:, p], minlength=entries),
                 *(np.bincount(codes[:, p], vectors[:, p, i], entries) for i in range(width))] for p in range(parts)]
        return np.array(sums).astype(np.int64).ravel()

    sums = summed_counts(table.select("vector", "code"), add, parts * (width + 1) * entries)
    sums = sums.reshape(parts, width + 1, entries).transpose(0, 2, 1)
    used = sums[:, :, :1] > 0
    return np.where(used, sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1), codebooks)


def compress_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``: the other columns of ``rows`` with code and error, and the learnt entries.

    ``code`` (binary) holds one entry number per part and ``error`` the squared distance to the entries,
    in units of 1/1024. Left out are vectors that are null, hold null or non-finite components, or have
    another length than the one of smallest key. If the length is no multiple of ``parts``, zeros are
    added behind. Components beyond what a squared distance can hold (131,072 at 64 dimensions) are
    held there. The codebooks start as the vectors of the smallest keys (null last); with fewer vectors
    than ``entries`` they are that short. An empty table gives no codes and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry number must fit a byte")
    columns = [c for c in rows.columns if c not in (vector, "vector", "code", "distances", "error")]
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col(vector).isNotNull() & finite).select(*columns, F.col(vector).alias("vector"))
    first = rows.select(key, "vector").orderBy(F.col(key).asc_nulls_last(), "vector")
    length = first.select(F.size("vector")).first()
    if length is None:
        empty = rows.select(*columns, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.empty((parts, 0, 0), dtype=np.int64)
    rows = rows.where(F.size("vector") == length[0])
    start = first.where(F.size("vector") == length[0]).limit(entries).collect()
    codebooks = _integers(np.array([r["vector"] for r in start], dtype=np.float64).reshape(len(start), -1), parts).transpose(1, 0, 2)
    table = _assign(rows, columns, codebooks, None)
    for _ in range(rounds):
        better = _means(table, codebooks)
        moved = (better != codebooks).any(axis=2)
        if not moved.any():
            break
        codebooks, before = better, table
        table = _assign(before, columns, codebooks, moved)
        discard(before)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return table.select(*columns, "code", error.alias("error")), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def error_by_label(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed error of all rows with the same label; null is a label, too."""
    totals = saved(codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    return codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
