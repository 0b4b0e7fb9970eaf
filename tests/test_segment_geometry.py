"""Principal directions and silhouettes against NumPy, over several blocks and passes."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from cartlens.operators import principal
from cartlens.operators import segments as seg


def _vectors(spark, points):
    rows = [(f"p{i:03}", [float(x) for x in point]) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, "product string, features array<double>").persist()


@pytest.mark.parametrize("basis", [96, 24])
def test_projection_equals_numpy_after_many_passes(spark, monkeypatch, basis):
    monkeypatch.setattr(principal, "MAX_BASIS", basis)
    draw = np.random.default_rng(5)
    points = draw.normal(size=(150, 60)) * np.linspace(1.3, 1.0, 60) + 4
    centred = points - points.mean(axis=0)
    directions = np.linalg.svd(centred, full_matrices=False)[2][:2].T
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), [0, 1]])
    got = {r["product"]: (r.pc1, r.pc2) for r in seg.pca_projection(_vectors(spark, points)).collect()}
    assert np.allclose([got[f"p{i:03}"] for i in range(150)], centred @ directions, atol=1e-6)


def test_projection_of_equal_points_and_of_few(spark):
    assert [tuple(r)[1:] for r in seg.pca_projection(_vectors(spark, [[2.0, 1.0]] * 4)).collect()] == [(0.0, 0.0)] * 4
    assert seg.pca_projection(_vectors(spark, [[2.0, 1.0]] * 2)).count() == 0
    line = seg.pca_projection(_vectors(spark, [[1.0], [2.0], [6.0]])).orderBy("product").collect()
    assert np.allclose([(r.pc1, r.pc2) for r in line], [(-2, 0), (-1, 0), (3, 0)])


@pytest.mark.parametrize("block_size", [7, 40, 512])
def test_silhouette_equals_brute_force(spark, monkeypatch, block_size):
    monkeypatch.setattr(seg, "COLUMN_SLICE", 5)
    draw = np.random.default_rng(2)
    points = draw.normal(size=(40, 12)) * (draw.random((40, 12)) < 0.3) - 1
    points[3] = points[4]
    labels = draw.integers(0, 3, size=(40, 2))
    labels[7, 0], labels[9, 1] = 5, -1  # alone in its cluster; without a label
    table = spark.createDataFrame([(f"p{i:03}", *map(int, row)) for i, row in enumerate(labels)], "product string, a int, b int")
    rows = seg.silhouette_values(_vectors(spark, points), table, ["a", "b"], block_size).collect()
    got = {(r["product"], r.labelling): (r.cluster, r.s) for r in rows}
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    expected = {}
    for labelling in (0, 1):
        found = labels[:, labelling]
        for i in np.flatnonzero(found >= 0):
            means = {c: distances[i, found == c].sum() / max((found == c).sum() - (c == found[i]), 1) for c in set(found) - {-1}}
            a, b = means.pop(found[i]), min(means.values())
            expected[f"p{i:03}", labelling] = (found[i], 0.0 if (found == found[i]).sum() == 1 else (b - a) / max(a, b))
    assert got.keys() == expected.keys()
    assert all(got[key][0] == c and got[key][1] == pytest.approx(s, abs=1e-6) for key, (c, s) in expected.items())


def test_products_of_full_rows_take_little_memory():
    draw = np.random.default_rng(3)
    points = draw.random((2, 200, 3000))
    sides = [pd.DataFrame({"places": [np.arange(3000, dtype=np.int32).tobytes()] * 200, "values": [row.tobytes() for row in side]})
             for side in points]
    tracemalloc.start()
    got = seg._products(*sides)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(got, points[0] @ points[1].T)
    assert peak < points[0].nbytes * 2  # less than the rows themselves
