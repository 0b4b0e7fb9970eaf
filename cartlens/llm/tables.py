"""Reading, saving and counting helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import new_work_path

_CHUNK = 1 << 16
#: Settings while a table is saved. Texts reach Python tasks in batches of a few megabytes, however long
#: they are: a task's arrays are many times as large as its batch.
_SAVING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that outlive a lost executor. So the shuffle files behind them
    are deleted at once, not when the driver happens to collect garbage.
    """
    path, conf = new_work_path(df.sparkSession, name), df.sparkSession.conf
    before = {key: conf.get(key, None) for key in _SAVING}
    try:
        for key, value in _SAVING.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._saved_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``saved``, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table._saved_path)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_bytes: int = 16 << 20, row_bytes: int = 64) -> DataFrame:
    """Hint a saved table for broadcast when its measured rows fit ``max_bytes``; else leave a shuffle join."""
    return F.broadcast(df) if df.count() * row_bytes <= max_bytes else df


def summed_counts(df: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Add up a count vector of fixed ``size`` over all rows.

    Each task adds its batches' vectors and passes on one vector; those are summed in two
    levels. Only the final vector, whose size is fixed, reaches the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += count(batch)
        parts = [total[i:i + _CHUNK] for i in range(0, size, _CHUNK)]
        used = [i for i, part in enumerate(parts) if part.any()]
        group = int(np.uint64(total.sum()) % np.uint64(32))
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(used, pa.int32()),
                                          "part": pa.array([group] * len(used), pa.int32()),
                                          "counts": pa.array([parts[i].tobytes() for i in used], pa.binary())})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(pdf["counts"].iloc[0], dtype=np.int64).copy()
        for raw in pdf["counts"].iloc[1:]:
            total += np.frombuffer(raw, dtype=np.int64)
        return pd.DataFrame({"chunk": pdf["chunk"].iloc[:1], "part": 0, "counts": [total.tobytes()]})

    schema = "chunk int, part int, counts binary"
    sums = (df.mapInArrow(partial, schema)
            .groupBy("chunk", "part").applyInPandas(add, schema)
            .groupBy("chunk").applyInPandas(add, schema))
    out = np.zeros(size, dtype=np.int64)
    for row in sums.collect():
        values = np.frombuffer(row["counts"], dtype=np.int64)
        out[row["chunk"] * _CHUNK:row["chunk"] * _CHUNK + len(values)] = values
    return out
