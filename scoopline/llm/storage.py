"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoopline.session import new_run_dir, remove_path

# Folders that ``stored`` has made, by the table that reads them.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once as Parquet under the shared folder and read them back.

    This cuts the lineage at a table that outlives any executor, and keeps a
    plan that reads the rows several times from computing them several times.
    """
    path = new_run_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove the files of ``tables``, each as returned by ``stored``, once nothing reads them any more."""
    for table in tables:
        remove_path(table.sparkSession, _folders.pop(table))


def with_position(table: DataFrame, group: list[str] | None = None, columns: list[Column | str] | None = None) -> DataFrame:
    """``table``, read from Parquet files, with each row's ``position`` from 0 in the order of files and their rows.

    ``group`` names partition columns within which positions start anew.
    ``columns`` are taken instead of all columns. The window runs over one row per
    file, so no task holds more than the counts.
    """
    group = group or []
    rows = table.select(*(columns or ["*"]), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy(*group, "_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_file")) - F.col("_rows")
    return rows.join(files.select("_file", before.alias("_before")), "_file").withColumn(
        "position", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def in_file_order(rows: DataFrame, purpose: str) -> DataFrame:
    """Store sorted ``rows`` and read them back with their ``position``, from 0."""
    return with_position(stored(rows, purpose))
