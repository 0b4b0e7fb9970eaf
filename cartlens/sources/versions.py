"""Saved tables that are replaced as a whole while others read them.

Each save writes a new folder ``version=<number>`` under the table's path. Spark adds the file
``_SUCCESS`` last, so a version counts only once all its rows are there: a save that breaks off leaves
the version before it in force, and jobs that still read an older version are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.session import folder_names, path_exists


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions, unfinished ones included, newest first."""
    names = [name.removeprefix("version=") for name in folder_names(spark, path) if name.startswith("version=")]
    return sorted((int(name) for name in names if name.isdigit()), reverse=True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder with the newest complete version; ``path`` itself where it holds a plain table; else None."""
    complete = (f"{path}/version={number}" for number in _numbers(spark, path))
    return next((folder for folder in [*complete, path] if path_exists(spark, f"{folder}/_SUCCESS")), None)


def save_version(df: DataFrame, path: str) -> str:
    """Save ``df`` as the next version and return its folder.

    Of two jobs that save the same version at once, the later one fails rather than mixing its rows in.
    """
    folder = f"{path}/version={max(_numbers(df.sparkSession, path), default=0) + 1}"
    df.write.mode("error").parquet(folder)
    return folder
