"""Principal directions of a table of points, without a matrix of all dimensions in one place.

The directions are the leading eigenvectors of the points' scatter matrix. That matrix is never built:
each pass over the points multiplies it by a few vectors, and the search widens by what these products
leave unexplained (a block Lanczos search). Only such vectors reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.kmeans import summed

BLOCK = 8  # vectors that one pass multiplies
MAX_BASIS = 96  # vectors kept before the search starts again from the best ones
MAX_PASSES = 200
TOLERANCE = 1e-11  # unexplained part of a direction's image, relative to the largest eigenvalue


def principal_directions(vectors: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(mean, directions)``: the mean point and ``k`` unit columns, the largest variance first.

    ``vectors`` has ``features`` and is read once per pass, so pass a saved or cached table. Each
    direction's component of largest size is positive. With fewer than ``k`` dimensions the last
    columns are zero.
    """
    width = vectors.select(F.size("features")).first()[0]
    totals = summed(vectors, lambda points: np.append(points.sum(axis=0), len(points)), width + 1)
    mean = totals[:-1] / totals[-1]

    def scatter(block: np.ndarray) -> np.ndarray:
        def image(points: np.ndarray) -> np.ndarray:
            centred = points - mean
            return (centred.T @ (centred @ block)).ravel()

        return summed(vectors, image, block.size).reshape(block.shape)

    fresh = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, max(BLOCK, k)))))[0]
    basis = images = np.empty((width, 0))
    for _ in range(MAX_PASSES):
        basis, images = np.hstack([basis, fresh]), np.hstack([images, scatter(fresh)])
        inner = basis.T @ images
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        best = turns[:, ::-1][:, :max(BLOCK, k)]
        rest = images @ best - basis @ best * values[::-1][:best.shape[1]]
        bound = TOLERANCE * max(values[-1], 0.0)
        if basis.shape[1] == width or np.linalg.norm(rest[:, :k], axis=0).max() <= bound:
            break
        if basis.shape[1] + BLOCK > MAX_BASIS:
            basis, images = basis @ best, images @ best
            best = np.eye(best.shape[1])
        rest -= basis @ (basis.T @ rest)
        left, sizes, _ = np.linalg.svd(rest, full_matrices=False)
        fresh = left[:, sizes > bound / 10][:, :width - basis.shape[1]]
        if not fresh.shape[1]:
            break
        fresh = np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]
    directions = basis @ best[:, :k]
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])]
    directions = directions * np.where(largest < 0, -1.0, 1.0)
    return mean, np.pad(directions, ((0, 0), (0, k - directions.shape[1])))
