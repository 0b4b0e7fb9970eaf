"""K-means for many numbers of clusters and many starts at once.

Every round reads the points once and moves the centres of all runs that still change: each task sums
its points per centre, and only these sums meet. Starts are drawn as in k-means++ (far points are
likelier), again for all starts in the same pass; a run with k clusters takes the first k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_ROUNDS = 300
_PIECE = 1 << 16


def points_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points * points).sum(axis=1)[:, None] + (centres * centres).sum(axis=1)
    return np.maximum(squares - 2 * points @ centres.T, 0)


def summed(vectors: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int, add: np.ufunc = np.add) -> np.ndarray:
    """The sum of ``count`` over all batches of points; only one vector of ``size`` reaches the driver.

    With ``np.minimum`` as ``add`` it is the smallest value at each place.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size) if add is np.add else np.full(size, np.inf)
        for batch in batches:
            if len(batch):
                total = add(total, count(points_of(batch)))
        pieces = [total[i:i + _PIECE].tobytes() for i in range(0, size, _PIECE)]
        yield pa.RecordBatch.from_pydict({"piece": pa.array(range(len(pieces)), pa.int32()), "sums": pa.array(pieces, pa.binary())})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        total = add.reduce([np.frombuffer(raw) for raw in pdf["sums"]], axis=0)
        return pd.DataFrame({"piece": pdf["piece"].iloc[:1], "sums": [total.tobytes()]})

    schema = "piece int, sums binary"
    rows = vectors.select("features").mapInArrow(partial, schema).groupBy("piece").applyInPandas(combine, schema).collect()
    return np.concatenate([np.frombuffer(raw) for _, raw in sorted(rows)])


def _starts(vectors: DataFrame, k: int, seeds: list[int]) -> np.ndarray:
    """For every seed, ``k`` points as (seed, point, dimension), each drawn with odds that grow with its distance to those before.

    A point's draw depends on the seed and its name only, not on how the points are spread over tasks.
    """
    chosen: list[np.ndarray] = []
    for step in range(k):
        known = np.stack(chosen, axis=1) if chosen else None

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                points = points_of(batch)
                names = pd.util.hash_array(np.array(batch.column("product").to_pylist(), dtype=object))
                for run, seed in enumerate(seeds):
                    mixed = pd.util.hash_array(names ^ np.uint64(seed * 1_000_003 + step + 1))
                    wait = -np.log((mixed.astype(np.float64) + 1) / 2.0 ** 64 * (1 - 1e-12))
                    weight = np.ones(len(points)) if known is None else _distances(points, known[run]).min(axis=1)
                    wait = np.where(weight > 0, wait / np.maximum(weight, 1e-300), np.inf)
                    best = int(wait.argmin())
                    yield pa.RecordBatch.from_pydict({"run": pa.array([run], pa.int32()), "wait": pa.array([wait[best]]),
                                                      "product": batch.column("product").slice(best, 1), "features": batch.column("features").slice(best, 1)})

        found = vectors.select("product", "features").mapInArrow(draw, "run int, wait double, product string, features array<double>")
        best = found.groupBy("run").agg(F.min(F.struct("wait", "product", "features"))["features"]).collect()
        chosen.append(np.array([features for _, features in sorted(best)]))
    return np.stack(chosen, axis=1)


def best_labellings(vectors: DataFrame, ks: list[int], seeds) -> tuple[DataFrame, list[int]]:
    """The cheapest of the seeded K-means runs for every k.

    ``vectors`` (product, features) are read once per round, so pass a saved or cached table. Returns
    ``(labels, full)``: labels has ``product`` and a ``k_<k>`` column per k; ``full`` lists each k whose
    labelling has no empty cluster. Runs without an empty cluster go first. A run ends when no point
    changes its cluster, so every centre is the mean of its points.
    """
    seeds = list(seeds)
    starts = _starts(vectors, max(ks), seeds)
    runs = [(k, start[:k]) for k in ks for start in starts]
    centres, before = [c for _, c in runs], [None] * len(runs)
    cost, empty, active = np.zeros(len(runs)), np.zeros(len(runs), dtype=bool), list(range(len(runs)))
    width = starts.shape[2]
    for _ in range(MAX_ROUNDS):
        now, old = [centres[r] for r in active], [before[r] for r in active]
        sizes = [len(c) for c in now]
        bounds = np.cumsum([0, *sizes])

        def move(points: np.ndarray) -> np.ndarray:
            near = _distances(points, np.concatenate(now))
            far = _distances(points, np.concatenate(old)) if old[0] is not None else None
            member, facts = np.zeros(near.shape), []
            for a, b in zip(bounds, bounds[1:]):
                label = near[:, a:b].argmin(axis=1)
                member[np.arange(len(points)), a + label] = 1
                changed = len(points) if far is None else (far[:, a:b].argmin(axis=1) != label).sum()
                facts += [changed, near[np.arange(len(points)), a + label].sum()]
            return np.concatenate([(member.T @ points).ravel(), member.sum(axis=0), facts])

        sums = summed(vectors, move, bounds[-1] * (width + 1) + 2 * len(active))
        totals = sums[:bounds[-1] * width].reshape(-1, width)
        counts = sums[bounds[-1] * width:bounds[-1] * (width + 1)]
        facts = sums[bounds[-1] * (width + 1):].reshape(-1, 2)
        still = []
        for r, a, b, (changed, total) in zip(active, bounds, bounds[1:], facts):
            n = counts[a:b, None]
            cost[r], empty[r] = total, bool((n == 0).any())
            if changed:
                before[r], centres[r] = centres[r], np.where(n > 0, totals[a:b] / np.maximum(n, 1), centres[r])
                still.append(r)
        active = still
        if not active:
            break
    chosen = [min((r for r, run in enumerate(runs) if run[0] == k), key=lambda r: (empty[r], cost[r], r)) for k in ks]
    final = [centres[r] for r in chosen]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = [pa.array(_distances(points_of(batch), c).argmin(axis=1) if len(batch) else [], pa.int32()) for c in final]
            yield pa.RecordBatch.from_arrays([batch.column("product"), *labels], ["product", *(f"k_{k}" for k in ks)])

    schema = T.StructType([T.StructField("product", T.StringType()), *(T.StructField(f"k_{k}", T.IntegerType()) for k in ks)])
    labels = vectors.select("product", "features").mapInArrow(label, schema).checkpoint(eager=True)
    return labels, [k for k, r in zip(ks, chosen) if not empty[r]]
