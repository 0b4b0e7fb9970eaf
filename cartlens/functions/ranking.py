"""Ranking helpers that never move a whole table into one task.

A window with ``orderBy`` and no ``partitionBy`` sends every row to a single
partition. ``with_global_rank`` instead range-partitions the rows, numbers them
inside each partition, and adds the row counts of the earlier partitions, read
from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                     start: int = 1, rank_type: str = "int") -> DataFrame:
    """Add a gap-free rank (``start``, ``start`` + 1, ...) in ``order``.

    ``order`` must be a total order (end it in a unique key) for the ranks to be
    deterministic. Two shuffles: one range exchange and one tiny aggregate. Ask for
    ``rank_type`` "long" where a table may hold more than two billion rows.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = (df.repartitionByRange(int(n), *order)
               .sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_mid"), 33))
               .persist())
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    ranked = (ordered.join(F.broadcast(offsets), "_part")
              .withColumn(rank_col, (F.coalesce(F.col("_off"), F.lit(0))
                                     + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)).cast(rank_type))
              .drop("_mid", "_part", "_off"))
    return ranked


def top_n_ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    ``limit`` after ``orderBy`` plans as a distributed top-k
    (TakeOrderedAndProject); only the ``n`` survivors are numbered together.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
