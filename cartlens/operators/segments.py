"""Product segmentation by co-purchase patterns.

Products are described by their co-occurrence rows (how often they share a
basket with every other eligible product), z-scored per column with population
moments. K-means groups them; our own Euclidean silhouette scores a
labelling. All matrices here are products x products: their size follows the
catalogue, not the number of baskets, and baskets only enter through one
distributed pair count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.joins import sized_broadcast
from cartlens.functions.ranking import with_global_rank
from cartlens.operators.kmeans import best_labellings, points_of, summed
from cartlens.operators.principal import principal_directions

COLUMN_SLICE = 1024  # columns of sparse rows that are multiplied at a time


def co_occurrence(baskets: DataFrame) -> DataFrame:
    """Baskets containing both products, for every ordered pair that co-occurs.

    Every product is paired with itself and with the later ones of its basket. These pairs are counted
    in one pass with a partial aggregate, and only the counts are mirrored; a product's pair with itself
    holds its frequency.
    """
    items = baskets.select(F.sort_array(F.array_distinct("items")).alias("items"))
    from_here = F.slice("items", F.col("i") + 1, F.size("items"))
    pairs = (items.select("items", F.posexplode("items").alias("i", "a"))
             .select("a", F.explode(from_here).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_baskets")))
    one_way = F.struct(F.col("a").alias("product_a"), F.col("b").alias("product_b"))
    other_way = F.struct(F.col("b").alias("product_a"), F.col("a").alias("product_b"))
    ways = F.when(F.col("a") == F.col("b"), F.array(one_way)).otherwise(F.array(one_way, other_way))
    return pairs.select(F.inline(ways), "n_baskets")


def eligible_products(frequencies: DataFrame, min_frequency: int = 5) -> DataFrame:
    """Products in at least ``min_frequency`` baskets, with their 0-based name order."""
    kept = frequencies.where(F.col("frequency") >= min_frequency).select("product", "frequency")
    return with_global_rank(kept, [F.col("product").asc()], "position", start=0)


def product_vectors(pairs: DataFrame, eligible: DataFrame) -> DataFrame:
    """Z-scored co-occurrence rows of the eligible products, as ``features`` arrays.

    Column j of the |E| x |E| matrix is standardised over all |E| rows, the
    implicit zeros included, with the population deviation; a constant column is
    all zeros. Only non-zero cells are stored until the final dense arrays.
    """
    e = eligible.select("product", "position").persist()
    n_e = e.count()
    if n_e < 2:
        return eligible.sparkSession.createDataFrame([], "product string, features array<double>")
    e_side = sized_broadcast(e, n_e)
    cells = (pairs.join(e_side.withColumnRenamed("product", "product_a").withColumnRenamed("position", "i"), "product_a")
             .join(e_side.withColumnRenamed("product", "product_b").withColumnRenamed("position", "j"), "product_b")
             .select("i", "j", F.col("n_baskets").cast("double").alias("v"))).persist()
    n = float(n_e)
    moments = cells.groupBy("j").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("nnz"))
    moments = moments.withColumn("mean", F.col("s") / F.lit(n))
    dev = (cells.join(moments.select("j", "mean"), "j")
           .groupBy("j").agg(F.sum((F.col("v") - F.col("mean")) ** 2).alias("ss")))
    stats = (moments.join(dev, "j")
             .select("j", "mean",
                     F.sqrt((F.col("ss") + (F.lit(n) - F.col("nnz")) * F.col("mean") ** 2) / F.lit(n)).alias("sd")))
    # Every column has at least its diagonal cell, so ``stats`` covers 0..|E|-1.
    zero_z = F.when(F.col("sd") > 0, -F.col("mean") / F.col("sd")).otherwise(F.lit(0.0))
    base = stats.agg(F.sort_array(F.collect_list(F.struct("j", zero_z.alias("z")))).alias("b")) \
        .select(F.transform("b", lambda x: x["z"]).alias("base"))
    z = F.when(F.col("sd") > 0, (F.col("v") - F.col("mean")) / F.col("sd")).otherwise(F.lit(0.0))
    rows = (cells.join(stats, "j")
            .groupBy("i").agg(F.collect_list("j").alias("idx"), F.collect_list(z).alias("val")))
    dense = rows.crossJoin(F.broadcast(base)).select("i", _densify("base", "idx", "val").alias("features"))
    return dense.join(e_side.withColumnRenamed("position", "i"), "i").select("product", "features")


def _densify(base, idx, val):
    """Dense rows: each row's non-zero cells overlaid on the column defaults.

    A pandas UDF (Arrow batches, one NumPy index assignment per row); the body
    is a closure so that workers need only NumPy and pandas.
    """

    def overlay(b_s: pd.Series, i_s: pd.Series, v_s: pd.Series) -> pd.Series:
        out = []
        for b, i, v in zip(b_s, i_s, v_s):
            d = np.asarray(b, dtype=float).copy()
            d[np.asarray(i, dtype=np.int64)] = np.asarray(v, dtype=float)
            out.append(d)
        return pd.Series(out)

    return F.pandas_udf(overlay, "array<double>")(base, idx, val)


def cluster_means(vectors: DataFrame, labels: DataFrame, label_col: str = "cluster") -> DataFrame:
    """Per cluster and dimension: the mean coordinate."""
    coords = vectors.select("product", F.posexplode("features").alias("j", "x"))
    return (coords.join(labels.select("product", label_col), "product")
            .groupBy(label_col, "j").agg(F.avg("x").alias("mu")))


def labelling_cost(vectors: DataFrame, labels: DataFrame, label_col: str = "cluster") -> float:
    """Within-cluster sum of squared Euclidean distances to the cluster means.

    One aggregation: per cluster, sum_i |x_i|^2 - |sum_i x_i|^2 / n_c.
    """
    data = vectors.join(labels.select("product", label_col), "product").select(
        label_col, array_to_vector("features").alias("fv"),
        F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x).alias("sq"))
    per = data.groupBy(label_col).agg(Summarizer.sum(F.col("fv")).alias("s"), F.sum("sq").alias("sq"),
                                      F.count(F.lit(1)).alias("n"))
    arr = vector_to_array("s")
    norm = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x)
    row = per.agg(F.sum(F.col("sq") - norm / F.col("n"))).first()
    return float(row[0] or 0.0)


def kmeans_segments(vectors: DataFrame, k: int = 4, n_init: int = 10, seeds=None) -> DataFrame:
    """Best of ``n_init`` seeded K-means runs by within-cluster cost.

    Returns ``product, cluster, cost``; clusters are renumbered 0..k'-1 over the
    non-empty ones, and ``cost`` is recomputed from the returned labelling.
    """
    n = vectors.count()
    if n == 0:
        return vectors.sparkSession.createDataFrame([], "product string, cluster int, cost double")
    if n == 1:
        return vectors.select("product", F.lit(0).alias("cluster"), F.lit(0.0).alias("cost"))
    k = max(2, min(k, n))
    labels = best_labellings(vectors, [k], seeds or range(n_init))[0].withColumnRenamed(f"k_{k}", "cluster")
    cost = labelling_cost(vectors, labels)
    dense = labels.select("cluster").distinct().withColumn(
        "new", F.dense_rank().over(Window.orderBy("cluster")) - 1)
    return (labels.join(F.broadcast(dense), "cluster")
            .select("product", F.col("new").cast("int").alias("cluster"), F.lit(cost).alias("cost")))


def _sparse_rows(vectors: DataFrame) -> DataFrame:
    """Each product's ``places`` and ``values`` that exceed the column's smallest value, packed as bytes.

    Moving all points by the same amount changes no distance, and in a co-occurrence column the smallest
    value is that of the products never bought together, so most cells vanish.
    """
    width = vectors.select(F.size("features")).first()[0]
    lowest = summed(vectors, lambda points: points.min(axis=0), width, np.minimum)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = points_of(batch) - lowest if len(batch) else []
            places = [np.flatnonzero(row).astype(np.int32) for row in rows]
            yield pa.RecordBatch.from_pydict({
                "product": batch.column("product"), "places": pa.array([p.tobytes() for p in places], pa.binary()),
                "values": pa.array([row[p].tobytes() for row, p in zip(rows, places)], pa.binary())})

    return vectors.select("product", "features").mapInArrow(pack, "product string, places binary, values binary")


def _products(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Dot products of every left with every right sparse row, a slice of columns at a time.

    Rows are read where they lie, so that beside them only one slice of each side takes memory.
    """
    sides = [([np.frombuffer(raw, np.int32) for raw in rows["places"]], [np.frombuffer(raw) for raw in rows["values"]])
             for rows in (left, right)]
    width = 1 + max((int(place[-1]) for places, _ in sides for place in places if len(place)), default=-1)
    total = np.zeros((len(left), len(right)))
    for start in range(0, width, COLUMN_SLICE):
        parts = []
        for places, values in sides:
            part = np.zeros((len(places), COLUMN_SLICE))
            for row, place, value in zip(part, places, values):
                a, b = np.searchsorted(place, np.array([start, start + COLUMN_SLICE], np.int32))
                row[place[a:b] - start] = value[a:b]
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _block_sums(label_cols: list[str]):
    """For two blocks of products: distance sums from each product to each cluster of the other block."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        in_first = rows["_blk"] == key[0]
        left, right = rows[in_first], rows if key[0] == key[1] else rows[~in_first]
        squares = [np.array([np.square(np.frombuffer(raw)).sum() for raw in side["values"]]) for side in (left, right)]
        d = np.sqrt(np.maximum(squares[0][:, None] + squares[1] - 2.0 * _products(left, right), 0.0))
        directions = [(left, right, d), (right, left, d.T)]
        if key[0] == key[1]:
            np.fill_diagonal(d, 0.0)
            directions = directions[:1]
        out = [pd.DataFrame({"product": [], "labelling": [], "cluster": [], "dist": [], "n": []})]
        for start, end, far in directions:
            for labelling, col in enumerate(label_cols):
                labels = end[col].to_numpy()
                for c in np.unique(labels[labels >= 0]):
                    mask = labels == c
                    out.append(pd.DataFrame({"product": start["product"].to_numpy(), "labelling": labelling, "cluster": int(c),
                                             "dist": far[:, mask].sum(axis=1), "n": int(mask.sum())}))
        return pd.concat(out[1:] or out, ignore_index=True)

    return run


def silhouette_values(vectors: DataFrame, labels: DataFrame, label_cols: list[str],
                      block_size: int = 512) -> DataFrame:
    """Per product and labelling: Euclidean silhouette (Rousseeuw 1987).

    ``labels`` has ``product`` and one integer column per labelling (negative or
    null = unlabelled). Products are cut into blocks of ``block_size``; every two blocks
    meet once, as sparse rows, in a task that returns only distance sums per cluster,
    never the pairs themselves. The work is quadratic in the number of products, as the
    exact silhouette requires. Returns ``product, labelling, cluster, s``; a product alone
    in its cluster scores 0.
    """
    lab = labels.select("product", *[F.coalesce(F.col(c), F.lit(-1)).cast("int").alias(c) for c in label_cols])
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "product string, labelling int, cluster int, s double")
    v = with_global_rank(_sparse_rows(vectors).join(lab, "product"), [F.col("product").asc()], "_pos", start=0).persist()
    n_blocks = (v.count() + block_size - 1) // block_size
    if n_blocks == 0:
        return vectors.sparkSession.createDataFrame([], "product string, labelling int, cluster int, s double")
    block = (F.col("_pos") / F.lit(block_size)).cast("int")
    meetings = v.withColumn("_blk", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    schema = "product string, labelling int, cluster int, dist double, n long"
    sums = (meetings.groupBy(F.least("_blk", "_other").alias("_first"), F.greatest("_blk", "_other").alias("_second"))
            .applyInPandas(_block_sums(label_cols), schema))
    per_cluster = sums.groupBy("product", "labelling", "cluster").agg(F.sum("dist").alias("dist"),
                                                                      F.sum("n").alias("n"))
    own = lab.select("product", F.posexplode(F.array(*[F.col(c) for c in label_cols])).alias("labelling", "own"))
    joined = per_cluster.join(own, ["product", "labelling"]).where(F.col("own") >= 0)
    scored = joined.groupBy("product", "labelling", "own").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("n"))).alias("n_own"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("dist"))).alias("d_own"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("dist") / F.col("n"))).alias("b"))
    a = F.col("d_own") / (F.col("n_own") - 1)
    s = (F.when(F.col("n_own") <= 1, F.lit(0.0))
         .when(F.col("b").isNull(), F.lit(None))
         .otherwise(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b")))))
    return scored.select("product", F.col("labelling").cast("int"), F.col("own").cast("int").alias("cluster"),
                         F.coalesce(s, F.lit(0.0)).alias("s"))


def select_k(vectors: DataFrame, k_min: int = 2, k_max: int = 8, n_init: int = 10) -> tuple[DataFrame, DataFrame]:
    """Best of ``n_init`` K-means runs per k, all scored in one silhouette pass.

    Returns ``(scores, labels)``: scores has ``k, n_clusters, silhouette, chosen``;
    labels has ``product`` and a ``k_<k>`` column per k. A k that leaves a cluster
    empty in every run has no score; the best mean silhouette wins, the smallest k on ties.
    """
    spark = vectors.sparkSession
    vectors = vectors.persist()
    n = vectors.count()
    ks = list(range(max(2, k_min), min(n - 1, k_max) + 1))
    labels, kept = best_labellings(vectors, ks, range(n_init)) if ks else (vectors.select("product"), [])
    if not kept:
        return spark.createDataFrame([], "k int, n_clusters int, silhouette double, chosen boolean"), labels
    cols = [f"k_{k}" for k in kept]
    sil = silhouette_values(vectors, labels, cols)
    ks_df = spark.createDataFrame([(i, k) for i, k in enumerate(kept)], "labelling int, k int")
    scores = (sil.groupBy("labelling").agg(F.avg("s").alias("silhouette"))
              .join(F.broadcast(ks_df), "labelling")
              .select(F.col("k").cast("int"), F.col("k").cast("int").alias("n_clusters"), "silhouette"))
    best = scores.orderBy(F.col("silhouette").desc(), F.col("k").asc()).limit(1).select(
        F.col("k").alias("best_k"))
    scores = scores.crossJoin(best).select("k", "n_clusters", "silhouette",
                                           (F.col("k") == F.col("best_k")).alias("chosen"))
    return scores, labels


def pca_projection(vectors: DataFrame, k: int = 2) -> DataFrame:
    """Coordinates ``pc1``..``pc<k>`` of each product on the main directions of all vectors (see ``principal``).

    Fewer than three products give no rows.
    """
    vectors = vectors.persist()
    names = [f"pc{i + 1}" for i in range(k)]
    schema = ", ".join(["product string", *(f"{name} double" for name in names)])
    if vectors.count() < 3:
        return vectors.sparkSession.createDataFrame([], schema)
    mean, directions = principal_directions(vectors, k)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = (points_of(batch) - mean) @ directions
                yield pa.RecordBatch.from_arrays([batch.column("product"), *(pa.array(c) for c in found.T)], ["product", *names])

    return vectors.select("product", "features").mapInArrow(project, schema)


def segment_agreement(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two segmentations (product, cluster) side by side, with their adjusted Rand index.

    The index counts pairs of products that both keep together, beyond what chance
    gives, over the products that both have. It is 1 when chance leaves nothing to
    agree on, and null for fewer than two common products.
    """
    both = (a.select("product", F.col("cluster").alias("segment_a"))
            .join(b.select("product", F.col("cluster").alias("segment_b")), "product", "full_outer"))

    def pairs_within(*cols: str) -> DataFrame:
        sizes = both.where("segment_a is not null and segment_b is not null").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        return sizes.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0)))

    together, n_common = pairs_within("segment_a", "segment_b").first()
    in_a, in_b = pairs_within("segment_a").first()[0], pairs_within("segment_b").first()[0]
    index = None
    if n_common >= 2:
        expected = in_a * in_b / (n_common * (n_common - 1) / 2)
        most = (in_a + in_b) / 2
        index = (together - expected) / (most - expected) if most != expected else 1.0
    return both.select("product", "segment_a", "segment_b", F.lit(n_common).cast("long").alias("n_common"),
                       F.lit(index).cast("double").alias("ari"))
