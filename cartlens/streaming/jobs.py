"""Streaming versions of the ingest, counting, rule and recommendation jobs.

Every job reads its table as a file stream with a declared schema and keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off. Exactly-once results come from two mechanisms:

* stateful ``dropDuplicates`` on the message key (basket_id, request_id), whose
  state is committed with each micro-batch, so a repeat is dropped however
  late it arrives;
* sinks that are idempotent per batch: the file sink's commit log, or
  ``foreachBatch`` writers that overwrite a folder named after the batch id,
  so a batch replayed after a failure rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.cleaning import has_items, with_clean_items
from cartlens.operators import recommend as rec
from cartlens.operators.mining import RULE_COLUMNS, Miner, association_rules
from cartlens.plans.common import MAX_LEN, MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT, mined
from cartlens.session import is_folder, new_work_path, path_exists
from cartlens.sources.feed import BASKET_COLUMNS
from cartlens.sources.tables import SCHEMAS, table_path


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state (one key per basket) on local disk rather than the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one input table, with its declared schema.

    ``path`` is a folder of the table's Parquet files, or a single
    ``<folder>/<file>.parquet``, in which case the folder is watched for files
    of that name only.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def clean_basket_stream(rows: DataFrame) -> DataFrame:
    """Cleaned, de-duplicated baskets from a stream of feed messages.

    Messages without a product go first, by a test that cleans nothing. The others are cleaned after
    the exchange that finds repeats: once per basket, and by as many tasks as it has partitions.
    """
    once = (rows.select("basket_id", "store_code", "checkout_at", "cells").where(has_items())
            .dropDuplicates(["basket_id"]))
    return with_clean_items(once).drop("cells").withColumn("n_items", F.size("items"))


def _run(query, stop_after_batches: int | None = None) -> None:
    """Run to the end of the available input, or stop after some micro-batches."""
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(query.recentProgress) < stop_after_batches:
            query.awaitTermination(0.1)
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def ingest_baskets_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                          max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Append newly seen cleaned baskets to the Parquet table at ``out_path``."""
    _use_rocksdb(spark)
    stream = clean_basket_stream(read_stream(spark, source, "basket_rows", max_files)).select(*BASKET_COLUMNS)
    query = (stream.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def basket_stream_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the till feed into the clean basket table; returns the final table."""
    work = work or new_work_path(spark, "basket_stream")
    ingest_baskets_stream(spark, table_path(data_dir, "basket_rows"), f"{work}/baskets", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/baskets")


def _versioned_writer(out: str, build):
    """foreachBatch writer: overwrite ``out/batch=<id>`` with ``build(batch_df, batch_id)``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = build(batch, batch_id)
        if result is not None:
            result.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def latest_version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The most recent complete batch folder written by a versioned writer, older than batch ``before`` if given."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(f"{out}/batch={max(ids)}")


def product_counts(baskets: DataFrame) -> DataFrame:
    """Baskets per product, from baskets as ``clean_basket_stream`` gives them.

    None of them is empty. Plain ``explode`` would test that again, by cleaning every basket once more.
    """
    return (baskets.select(F.explode_outer("items").alias("product"))
            .groupBy("product").agg(F.count(F.lit(1)).alias("frequency")))


def count_items_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Running product frequencies; each batch publishes the complete counts."""
    _use_rocksdb(spark)
    baskets = clean_basket_stream(read_stream(spark, source, "basket_rows", max_files))
    query = (product_counts(baskets).writeStream.outputMode("complete")
             .foreachBatch(_versioned_writer(out, lambda df, _: df))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def item_frequencies_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Product frequencies maintained from the feed stream; returns the final counts."""
    work = work or new_work_path(spark, "item_stream")
    count_items_stream(spark, table_path(data_dir, "basket_rows"), f"{work}/counts", f"{work}/checkpoint")
    return latest_version(spark, f"{work}/counts")


def refresh_rules_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None, stop_after_batches: int | None = None,
                         min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                         min_lift: float = MIN_LIFT, max_len: int = MAX_LEN) -> None:
    """Republish the rule table after every batch of arriving baskets.

    The running state is the weighted basket table (one row per distinct item
    set with its number of baskets), versioned per batch next to the rules:
    it is a compact, exact summary from which every itemset count follows.
    Each batch merges its new baskets into the previous version and re-mines.
    """
    _use_rocksdb(spark)
    baskets = clean_basket_stream(read_stream(spark, source, "basket_rows", max_files))
    state_dir, rules_dir = f"{out}/weighted", f"{out}/rules"

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = (batch.select(F.sort_array(F.array_distinct("items")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("weight")))
        # A batch that is repeated after a crash may have left its own version behind.
        previous = latest_version(s, state_dir, before=batch_id)
        if previous is not None:
            new = new.unionByName(previous.select("items", "weight"))
        # Cached, the sets stay laid out by their items, and mining need not exchange them again.
        merged = new.groupBy("items").agg(F.sum("weight").alias("weight")).persist()
        merged.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")
        miner = Miner(merged, weight_col="weight")
        itemsets = miner._keep(miner.itemsets(min_support, max_len))
        rules = association_rules(itemsets, min_confidence, min_lift, itemsets.count()).select(*RULE_COLUMNS)
        rules.write.mode("overwrite").parquet(f"{rules_dir}/batch={batch_id}")
        miner.release()
        merged.unpersist()

    query = (baskets.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def rules_stream_refresh(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Rule table kept current from the feed stream; returns the final published table."""
    work = work or new_work_path(spark, "rules_stream")
    refresh_rules_stream(spark, table_path(data_dir, "basket_rows"), work, f"{work}/checkpoint")
    return latest_version(spark, f"{work}/rules")


def answer_requests_stream(spark: SparkSession, source: str, rules: DataFrame, out: str, checkpoint: str,
                           max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Answer recommendation requests as they arrive against a fixed rule table."""
    _use_rocksdb(spark)
    rules = rules.select("antecedents", "consequents", "confidence", "lift").persist()
    n_rules = rules.count()
    requests = read_stream(spark, source, "recommend_requests", max_files).dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> DataFrame:
        valid = rec.validate_requests(batch)
        return rec.answer_requests(valid, rules, n_rules)

    query = (requests.writeStream.foreachBatch(_versioned_writer(out, answer))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def recommend_requests_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Recommendation service over the request stream; returns every answer written."""
    work = work or new_work_path(spark, "recommend_stream")
    # Rules are mined once and kept beside the checkpoint, so a restart answers by the same rules.
    if not path_exists(spark, f"{work}/rules/_SUCCESS"):
        mined(spark, data_dir)[1].write.mode("overwrite").parquet(f"{work}/rules")
    rules = spark.read.parquet(f"{work}/rules")
    answer_requests_stream(spark, table_path(data_dir, "recommend_requests"), rules, f"{work}/answers",
                           f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/answers"):
        return spark.createDataFrame([], "request_id bigint, rank int, product string, coverage double, "
                                         "confidence double, lift double, rule string")
    return spark.read.parquet(f"{work}/answers").drop("batch")


# The longest time between a checkout and the arrival of its message in the till feed.
FEED_DELAY = "45 days"


def hourly_baskets_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          lateness: str = FEED_DELAY, max_files: int | None = None,
                          stop_after_batches: int | None = None) -> None:
    """Baskets per store and checkout hour, each window emitted once it is complete.

    The watermark on checkout time bounds both the window state and the
    de-duplication state. A window is complete ``lateness`` after its end; messages that
    arrive later still are not counted, so the default covers the delay of the till feed.
    """
    _use_rocksdb(spark)
    rows = read_stream(spark, source, "basket_rows", max_files)
    # A basket counts when cleaning would leave it a product; which ones does not matter here.
    cleaned = (rows.where(has_items()).select("basket_id", "store_code", "checkout_at")
               .withWatermark("checkout_at", lateness)
               .dropDuplicatesWithinWatermark(["basket_id"]))
    counts = (cleaned.groupBy("store_code", F.window("checkout_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_baskets"))
              .select("store_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_baskets"))
    query = (counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def store_hourly_baskets_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                lateness: str = FEED_DELAY) -> DataFrame:
    """Baskets per store and checkout hour, from the feed stream, for the hours that are complete."""
    work = work or new_work_path(spark, "hourly_stream")
    hourly_baskets_stream(spark, table_path(data_dir, "basket_rows"), f"{work}/hourly", f"{work}/checkpoint", lateness)
    return spark.read.parquet(f"{work}/hourly")
