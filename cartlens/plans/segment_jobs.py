"""Segmentation jobs: co-occurrence, product vectors, K-means, silhouette, PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.operators import segments as seg
from cartlens.operators.catalog import placed_products
from cartlens.operators.profile import item_counts
from cartlens.plans.common import BASKETS_CTE, baskets
from cartlens.session import checkpoint_root, new_work_path
from cartlens.sources.results import read_segments, read_segments_csv, write_segments_csv, write_table
from cartlens.sources.tables import read_table

MIN_FREQUENCY = 5
K_RANGE = (2, 8)  # numbers of segments that are tried


def co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.co_occurrence(baskets(spark, data_dir))


def eligible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.eligible_products(item_counts(baskets(spark, data_dir)), MIN_FREQUENCY)


def _vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Eligible products and their vectors, checkpointed to the shared folder.

    K-means, the silhouette and PCA each run many jobs over the vectors; a
    reliable checkpoint cuts the long lineage behind them (so planning every
    job stays cheap) and lets a lost executor's blocks be re-read rather than
    recomputed from the baskets.
    """
    return basket_vectors(baskets(spark, data_dir))


def basket_vectors(b: DataFrame, min_frequency: int = MIN_FREQUENCY) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(b.sparkSession)
    eligible = seg.eligible_products(item_counts(b), min_frequency).checkpoint(eager=True)
    vectors = seg.product_vectors(seg.co_occurrence(b), eligible).checkpoint(eager=True)
    return vectors, eligible


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vectors(spark, data_dir)[0]


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means with k = 4, best of ten seeded starts."""
    return seg.kmeans_segments(_vectors(spark, data_dir)[0], k=4, n_init=10)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean silhouette of the shelf-plan aisles over the product vectors."""
    vectors = _vectors(spark, data_dir)[0]
    placed = placed_products(read_table(spark, data_dir, "shelf_plan"))
    labels = vectors.select("product").join(placed, "product").checkpoint(eager=True)
    if labels.select("aisle").distinct().count() < 2:
        return spark.createDataFrame([], "product string, aisle int, s double")
    sil = seg.silhouette_values(vectors, labels.select("product", F.col("aisle").alias("aisle_label")),
                                ["aisle_label"])
    return sil.select("product", F.col("cluster").alias("aisle"), "s")


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of a seeded K-means labelling for each k in 2..8, best flagged."""
    return seg.select_k(_vectors(spark, data_dir)[0], 2, 8)[0]


def segment_products(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Eligible products into K-means segments with k in 2..8 chosen by silhouette.

    Writes the segment table (product, frequency, cluster) as Parquet and as a
    CSV export, and returns every product with n_clusters and the silhouette.
    Clusters are numbered by their most frequent product.
    """
    vectors, eligible = _vectors(spark, data_dir)
    result = segments_from_vectors(vectors, eligible)
    out_path = out_path or new_work_path(spark, "segments")
    write_table(result, f"{out_path}/table")
    write_segments_csv(result, f"{out_path}/csv")
    return spark.read.parquet(f"{out_path}/table")


def segments_from_vectors(vectors: DataFrame, eligible: DataFrame, k_range: tuple[int, int] = K_RANGE) -> DataFrame:
    """Every product with its segment; the number of segments in ``k_range`` with the best silhouette wins.

    If there are too few products for any of these numbers, there are two segments and the silhouette is -1.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    empty = spark.createDataFrame([], "product string, frequency bigint, cluster int, n_clusters int, "
                                      "silhouette double")
    if n < 2:
        return empty
    freq = eligible.select("product", "frequency")
    if n <= k_range[0]:
        labels = seg.best_labellings(vectors, [2], range(10))[0].withColumnRenamed("k_2", "raw") if n > 2 else vectors.select(
            "product", (F.dense_rank().over(Window.orderBy("product")) - 1).alias("raw"))
        k, score = 2, -1.0
    else:
        scores, all_labels = seg.select_k(vectors, *k_range)
        best = scores.where("chosen").first()
        if best is None:
            # Products that are all bought alike cannot be told apart: the first stands alone.
            first = vectors.agg(F.min("product")).first()[0]
            k, score = 2, 0.0
            labels = vectors.select("product", (F.col("product") != first).cast("int").alias("raw"))
        else:
            k, score = int(best["k"]), float(best["silhouette"])
            labels = all_labels.select("product", F.col(f"k_{k}").alias("raw"))
    lf = labels.join(freq, "product")
    leaders = (lf.withColumn("_r", F.row_number().over(
        Window.partitionBy("raw").orderBy(F.col("frequency").desc(), F.col("product").asc())))
        .where("_r = 1").select("raw", "frequency", "product"))
    order = leaders.withColumn("cluster", (F.row_number().over(
        Window.orderBy(F.col("frequency").desc(), F.col("product").asc())) - 1).cast("int")).select("raw", "cluster")
    return (lf.join(F.broadcast(order), "raw")
            .select("product", F.col("frequency").cast("long"), "cluster",
                    F.lit(k).cast("int").alias("n_clusters"), F.lit(score).alias("silhouette"))
            .orderBy("cluster", F.col("frequency").desc(), "product"))


#: (min_frequency, fewest and most segments) of ``segment_parameter_comparison``.
SEGMENT_SETTINGS = [(5, 2, 8), (50, 2, 8), (50, 9, 15)]


def segment_parameter_comparison(spark: SparkSession, data_dir: str,
                                 settings: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """The products' segments under several frequency limits and ranges of k, side by side."""
    b = baskets(spark, data_dir)
    vectors = {least: basket_vectors(b, least) for least in {s[0] for s in settings or SEGMENT_SETTINGS}}
    found = None
    for least, k_min, k_max in settings or SEGMENT_SETTINGS:
        rows = segments_from_vectors(*vectors[least], k_range=(k_min, k_max)).select(
            F.lit(least).alias("min_frequency"), F.lit(k_min).alias("k_min"), F.lit(k_max).alias("k_max"), "product", "frequency",
            F.col("cluster").alias("segment"), F.lit(vectors[least][0].count()).cast("long").alias("n_products"),
            F.col("n_clusters").alias("n_segments"), "silhouette")
        found = rows if found is None else found.unionAll(rows)
    return found


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether segments are real: segment the baskets of even and of odd ids apart and compare the two."""
    b = baskets(spark, data_dir)
    halves = [segments_from_vectors(*basket_vectors(b.where(F.pmod("basket_id", F.lit(2)) == half))).checkpoint()
              for half in (0, 1)]
    return seg.segment_agreement(*halves)


def segments_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment table and CSV export, read both back; returns the CSV read-back."""
    vectors, eligible = _vectors(spark, data_dir)
    result = segments_from_vectors(vectors, eligible).select("product", "frequency", "cluster")
    out_path = new_work_path(spark, "segments_round_trip")
    write_table(result, f"{out_path}/table")
    write_segments_csv(result, f"{out_path}/csv")
    table = read_segments(spark, f"{out_path}/table")
    csv = read_segments_csv(spark, f"{out_path}/csv")
    if table.exceptAll(csv).limit(1).count() or csv.exceptAll(table).limit(1).count():
        raise ValueError("segment CSV export does not read back as written")
    return csv


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.pca_projection(_vectors(spark, data_dir)[0], 2)


# The same results stated in DuckDB SQL (input tables registered as views), for the tests.
CO_OCCURRENCE_SQL = f"""WITH {BASKETS_CTE},
occ AS (SELECT basket_id, unnest(list_distinct(items)) AS p FROM baskets)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS n_baskets FROM occ x JOIN occ y USING (basket_id)
GROUP BY x.p, y.p"""

ELIGIBLE_PRODUCTS_SQL = f"""WITH {BASKETS_CTE},
counts AS (SELECT item AS product, count(*) AS frequency FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item)
SELECT product, frequency, (row_number() OVER (ORDER BY product) - 1)::INTEGER AS position
FROM counts WHERE frequency >= 5"""
