"""Segmentation, saved results, CSV export lines and streaming restarts."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.functions.name_sets import join_names
from cartlens.operators import segments as seg
from cartlens.operators.profile import item_counts
from cartlens.sources import results
from cartlens.sources.tables import BASKET_ROWS
from cartlens.streaming import jobs as stream


def _baskets(spark, lists):
    return spark.createDataFrame([(i, items) for i, items in enumerate(lists)], "basket_id long, items array<string>")


def test_co_occurrence_pairs_and_diagonal(spark):
    b = _baskets(spark, [["rice", "beans", "salsa"], ["rice", "salsa"], ["beans", "lime"]])
    got = {(r.product_a, r.product_b): r.n_baskets for r in seg.co_occurrence(b).collect()}
    assert got[("rice", "salsa")] == got[("salsa", "rice")] == 2 and got[("beans", "lime")] == 1
    assert got[("beans", "beans")] == 2 and ("rice", "lime") not in got


def test_silhouette_is_euclidean(spark):
    vectors = spark.createDataFrame([("p0", [0.0]), ("p1", [1.0]), ("p4", [4.0]), ("p6", [6.0])],
                                    "product string, features array<double>")
    labels = spark.createDataFrame([("p0", 0), ("p1", 0), ("p4", 1), ("p6", 1)], "product string, lab int")
    s = seg.silhouette_values(vectors, labels, ["lab"]).agg(F.avg("s")).first()[0]
    assert s == pytest.approx(0.653734, abs=1e-6)


COOKING, NURSERY = ["olives", "pasta", "pesto"], ["bibs", "diapers", "formula", "lotion", "wipes"]
PLANTED = [COOKING] * 9 + [NURSERY] * 14 + [["pasta", "wipes"]] * 2


def test_planted_groups_are_recovered(spark):
    b = _baskets(spark, PLANTED)
    eligible = seg.eligible_products(item_counts(b), 1)
    vectors = seg.product_vectors(seg.co_occurrence(b), eligible).checkpoint(eager=True)
    rows = vectors.collect()
    mat = np.array([r.features for r in rows])
    assert np.allclose(mat.mean(axis=0), 0.0)
    scores, labels = seg.select_k(vectors, 2, 4)
    best = scores.where("chosen").first()
    assert best.k == 2 and best.silhouette > 0.2
    lab = {r.product: r.k_2 for r in labels.collect()}
    assert len({lab[p] for p in COOKING}) == 1
    assert len({lab[p] for p in NURSERY}) == 1
    assert lab["pasta"] != lab["wipes"]
    km = seg.kmeans_segments(vectors, k=2, n_init=3).collect()
    assert km[0].cost == pytest.approx(seg.labelling_cost(vectors, seg.kmeans_segments(vectors, 2, 3)), rel=1e-6)


def test_pca_matches_numpy_up_to_sign(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12, 5)) * np.array([5.0, 3.0, 1.0, 0.5, 0.1])
    vectors = spark.createDataFrame([(f"p{i}", [float(v) for v in row]) for i, row in enumerate(x)],
                                    "product string, features array<double>")
    got = {r.product: (r.pc1, r.pc2) for r in seg.pca_projection(vectors).collect()}
    c = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(c, full_matrices=False)
    proj = c @ vt[:2].T
    for i in range(12):
        assert abs(abs(got[f"p{i}"][0]) - abs(proj[i, 0])) < 1e-6
        assert abs(abs(got[f"p{i}"][1]) - abs(proj[i, 1])) < 1e-6


def test_csv_exports_give_back_every_name(spark):
    # made-up names that look like the export's own punctuation
    names = ["flakes, coarse", '"big" cola', '"', '""', 'a"b', "x,", ",y", ", ", "back\\slash", "\\", "crème", 'say ", "', "line\nbreak", "cr\r\nlf", "tab\t", "plain"]
    out = tempfile.mkdtemp(prefix="cartlens-test-")
    pairs = [([a], [b], 0.1, 1.0, 2.0, float("inf")) for a in names for b in names if a != b] + [(names, ["milk"], 0.1, 0.5, 2.0, 1.5)]
    rules = spark.createDataFrame(pairs, "antecedents array<string>, consequents array<string>, support double, "
                                         "confidence double, lift double, conviction double")
    results.write_rules_csv(rules, f"{out}/rules")
    back = results.read_rules_csv(spark, f"{out}/rules").collect()
    assert sorted(map(tuple, back), key=str) == sorted([(sorted(a), b, *m) for a, b, *m in pairs], key=str)
    sets = spark.createDataFrame([([a, b], 0.5) for a in names for b in names if a < b], "itemsets array<string>, support double")
    results.write_itemsets_csv(sets, f"{out}/itemsets")
    assert sorted(map(tuple, results.read_itemsets_csv(spark, f"{out}/itemsets").collect())) == sorted(map(tuple, sets.collect()))
    cells = spark.createDataFrame([(["b", "a"],), (["salt, coarse", "a"],)], "s array<string>").select(join_names(F.col("s"))).collect()
    assert [c[0] for c in cells] == ["a, b", 'a, "salt, coarse"']
    with pytest.raises(Exception):
        results.read_rules(spark, f"{out}/missing").count()


def test_segments_csv_round_trip_keeps_odd_names(spark):
    out = tempfile.mkdtemp(prefix="cartlens-test-")
    rows = [("flakes, coarse", 3, 0), ('say "cheese"', 2, 1), ("crème brûlée ", 1, 1), ("o'clock", 5, 0)]
    df = spark.createDataFrame(rows, results.SEGMENTS_SCHEMA)
    results.write_segments_csv(df, f"{out}/csv")
    back = sorted(tuple(r) for r in results.read_segments_csv(spark, f"{out}/csv").collect())
    assert back == sorted(rows)


def test_products_bought_alike_keep_their_rows(spark):
    from cartlens.plans.segment_jobs import segments_from_vectors

    vectors = spark.createDataFrame([(p, [0.0, 0.0]) for p in "abc"], "product string, features array<double>")
    rows = segments_from_vectors(vectors, vectors.select("product", F.lit(5).cast("long").alias("frequency"))).collect()
    assert sorted(r.product for r in rows) == ["a", "b", "c"] and {r.cluster for r in rows} == {0, 1}


def test_rule_stream_restarts_after_a_crash_inside_a_batch(spark, monkeypatch):
    # made-up baskets for the test: one file per batch
    src, work = tempfile.mkdtemp(prefix="cartlens-rules-src-"), tempfile.mkdtemp(prefix="cartlens-rules-work-")
    lists = [["kiwi", "leek"]] * 4 + [["yam"]] * 3 + [["kiwi", "leek", "yam"]] * 2
    for part in range(3):
        rows = [(3 * i + part, "ST1", items) for i, items in enumerate(lists)]
        (spark.createDataFrame(rows, "basket_id long, store_code string, cells array<string>")
         .selectExpr("basket_id", "store_code", "timestamp'2026-01-01' checkout_at", "timestamp'2026-01-01' received_at", "cells")
         .coalesce(1).write.mode("append").parquet(src))
    real, calls = stream.association_rules, []

    def fail_second(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made-up crash after the state is written")
        return real(*args)

    monkeypatch.setattr(stream, "association_rules", fail_second)
    run = lambda: stream.refresh_rules_stream(spark, src, work, f"{work}/ck", max_files=1, min_support=0.1)
    with pytest.raises(Exception):
        run()
    run()
    weights = {tuple(r["items"]): r.weight for r in stream.latest_version(spark, f"{work}/weighted").collect()}
    assert weights == {("kiwi", "leek"): 12, ("yam",): 9, ("kiwi", "leek", "yam"): 6}


def test_stream_ingest_survives_a_stop(spark, small_dir):
    src = tempfile.mkdtemp(prefix="cartlens-stream-src-")
    rows = spark.read.schema(BASKET_ROWS).parquet(f"{small_dir}/basket_rows.parquet")
    for i in range(3):
        rows.where(F.abs(F.xxhash64("basket_id", "received_at")) % 3 == i).write.parquet(f"{src}/part{i}")
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(src) for f in fs if f.endswith(".parquet")]
    flat = tempfile.mkdtemp(prefix="cartlens-stream-flat-")
    for i, f in enumerate(sorted(files)):
        os.link(f, f"{flat}/{i:03d}.parquet")
    work = tempfile.mkdtemp(prefix="cartlens-stream-work-")
    stream.ingest_baskets_stream(spark, flat, f"{work}/out", f"{work}/ck", max_files=1, stop_after_batches=1)
    stream.ingest_baskets_stream(spark, flat, f"{work}/out", f"{work}/ck", max_files=1)
    from cartlens.sources.feed import clean_feed
    got = spark.read.parquet(f"{work}/out")
    want = clean_feed(rows)
    assert got.count() == want.count()
    assert got.select("basket_id", "items").exceptAll(want.select("basket_id", "items")).count() == 0


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_jobs_end_equal_to_batch_jobs(spark, small_dir):
    from cartlens.plans import profiling, recommend_jobs, rules_jobs

    assert _same(stream.item_frequencies_stream(spark, small_dir), profiling.item_frequencies(spark, small_dir),
                 ["product", "frequency"])
    streamed = stream.rules_stream_refresh(spark, small_dir)
    batch = rules_jobs.association_rules_job(spark, small_dir)
    assert streamed.count() == batch.count() > 0
    assert streamed.select("antecedents", "consequents").exceptAll(batch.select("antecedents", "consequents")).count() == 0
    assert _same(stream.recommend_requests_stream(spark, small_dir),
                 recommend_jobs.recommend_for_requests(spark, small_dir),
                 ["request_id", "rank", "product", "coverage", "confidence", "lift", "rule"])


def test_refreshed_rules_are_mined_from_cached_sets(spark, small_dir, tmp_path, monkeypatch):
    from cartlens.streaming import jobs

    cached = []
    miner = jobs.Miner
    monkeypatch.setattr(jobs, "Miner", lambda sets, **kwargs: cached.append(sets.storageLevel.useMemory) or miner(sets, **kwargs))
    jobs.rules_stream_refresh(spark, small_dir, str(tmp_path / "work"))
    assert cached == [True]
