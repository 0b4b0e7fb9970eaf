"""Read folders of basket CSV files in parallel, line breaks inside quoted fields included.

Spark cuts large files into splits and reads their lines in order, but whether a line begins a record
depends on all quotes before it. Every line therefore gets two answers: is a quoted field open behind it
if none was open before it, and if one was? Within a split these answers are chained by running
sums, and from split to split by one small row each. Files in which no line leaves a quoted field
open, which are most, have one record per line and skip this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.joins import sized_broadcast
from cartlens.session import new_work_path

# A quoted field is open from a quote at the beginning of a field to the next single quote. The parts
# are possessive, so that no line makes the matcher backtrack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_CLOSED_FIELDS = rf'(?:,(?:{_QUOTED}"[^,]*+|(?!")[^,]*+))*+'
_OPENS = rf'(?s)^{_CLOSED_FIELDS},{_QUOTED}\z'
_STAYS_OPEN = rf'(?s)^[^"]*+(?:""[^"]*+)*+(?:"[^,]*+{_CLOSED_FIELDS},{_QUOTED})?+\z'


def _chained(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """Add ``before_0`` and ``before_1``: whether a field is open before each row, for both states before the first.

    ``after_0`` and ``after_1`` hold a row's own answers. A row that gives the same answer to both settles
    the state; others keep or flip it.
    """
    earlier = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flips = (F.col("after_0") & ~F.col("after_1")).cast("int")
    rows = rows.withColumns({"_flips": F.sum(flips).over(up_to), "_flips_before": F.coalesce(F.sum(flips).over(earlier), F.lit(0))})
    settled = F.when(F.col("after_0") == F.col("after_1"), F.struct(F.col("after_0").cast("int").alias("state"), "_flips"))
    last = F.last(settled, ignorenulls=True).over(earlier)
    rows = rows.withColumn("_last", last)
    state = lambda entry: (F.coalesce(F.col("_last.state") - F.col("_last._flips"), F.lit(entry)) + F.col("_flips_before")) % 2 != 0
    return rows.withColumns({"before_0": state(0), "before_1": state(1)}).drop("_flips", "_flips_before", "_last")


def _joined_records(lines: DataFrame) -> DataFrame:
    """Whole records (source_file, line_no, line) of numbered lines, some of which go on in the next line."""
    text = F.concat(F.lit(","), F.col("line"))
    answers = lines.withColumns({"after_0": text.rlike(_OPENS), "after_1": F.col("line").rlike(_STAYS_OPEN)})
    in_split = _chained(answers, ["source_file", "split"], "line_no")
    # One row per split: what the whole split makes of either state.
    after = lambda i: F.when(F.col(f"before_{i}"), F.col("after_1")).otherwise(F.col("after_0"))
    ends = in_split.groupBy("source_file", "split").agg(
        F.max_by(after(0), "line_no").alias("after_0"), F.max_by(after(1), "line_no").alias("after_1"))
    entries = _chained(ends, ["source_file"], "split").select("source_file", "split", F.col("before_0").alias("open"))
    known = (in_split.join(sized_broadcast(entries), ["source_file", "split"])
             .withColumn("goes_on", F.when(F.col("open"), F.col("before_1")).otherwise(F.col("before_0"))))
    # A line that begins no record belongs to the last one begun, which may lie in an earlier split.
    along = Window.partitionBy("source_file", "split").orderBy("line_no")
    known = known.withColumn("record", F.max(F.when(~F.col("goes_on"), F.col("line_no"))).over(along))
    begun = known.groupBy("source_file", "split").agg(F.max("record").alias("last"))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.select("source_file", "split", F.max("last").over(earlier).alias("carried"))
    known = known.join(sized_broadcast(begun), ["source_file", "split"]).withColumn("record", F.coalesce("record", "carried"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (known.groupBy("source_file", "record").agg(parts.alias("parts"))
            .select("source_file", F.col("record").alias("line_no"), F.array_join("parts.line", "\n").alias("line")))


def read_csv_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """The records of all files under ``path`` whose name fits ``pattern``: source_file, line_no, line.

    ``source_file`` is the file's full path and ``line_no`` the line on which the record begins, from 1.
    ``line`` is the record without its line break; breaks inside quoted fields stay as they are.
    Lines end in LF or CR LF. A byte order mark is dropped. A quoted field that is never closed
    reaches to the end of its file. Text is taken as UTF-8.
    """
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .option("lineSep", "\n").text(path))
    # Written once, since the order of rows in a split is only known while it is read.
    work = new_work_path(spark, "csv_lines")
    (files.select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
                  F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
     .write.parquet(work))
    lines = spark.read.schema("source_file string, split long, id long, line string").parquet(work)
    splits = lines.groupBy("source_file", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("source_file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^﻿", "")).otherwise(F.col("line"))
    numbered = (lines.join(sized_broadcast(splits), ["source_file", "split"])
                .select("source_file", "split", (F.col("id") + F.col("shift")).alias("line_no"), "line").withColumn("line", line))
    broken = (numbered.where(F.contains("line", F.lit('"')) & F.concat(F.lit(","), F.col("line")).rlike(_OPENS))
              .select("source_file").distinct())
    n_broken = broken.count()
    whole = numbered.drop("split")
    if n_broken:
        broken = sized_broadcast(broken, n_broken)
        whole = (whole.join(broken, "source_file", "left_anti")
                 .unionByName(_joined_records(numbered.join(broken, "source_file", "left_semi"))))
    return whole.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
