"""File sources and sinks: Parquet tables, CSV with a header, and JSON documents.

A table or document set that is replaced in full lives in a folder of versions.
A write adds a version, and the newest complete one is the table, so readers of
the last version aren't disturbed and a failed write changes nothing. Nothing is
deleted here; remove old versions when no reader needs them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scoopline.session import matching_paths


# Quotes inside a value are doubled, and blanks around it belong to it.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: StructType, damaged: str | None = None) -> DataFrame:
    """Read CSV files with a header row and a declared schema; empty fields become null.

    A line that doesn't fit the schema has nulls in place of what can't be read.
    With ``damaged``, a column of that name holds such lines as they stand and is
    null for all others; store the result before choosing by it, since Spark reads
    only the columns that a query needs. Values may hold line breaks, so a file is
    read by one task: export large tables as many files.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, lineSep="\n")
    if damaged:
        schema = StructType([*schema.fields, StructField(damaged, StringType())])
        reader = reader.option("columnNameOfCorruptRecord", damaged)
    df = reader.schema(schema).csv(path)
    return df.toDF(*[c.lower() for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header row; ``mode='append'`` adds files to the folder, 'overwrite' replaces it.

    Null and empty texts are empty fields.
    """
    df.write.mode(mode).options(**CSV_FORMAT, emptyValue="", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)


def _new_version(path: str) -> str:
    return f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of the table or documents at ``path``."""
    complete = matching_paths(spark, f"{path}/version-*/_SUCCESS")
    if not complete:
        raise FileNotFoundError(f"no complete version under {path}")
    return max(complete).rsplit("/", 1)[0]


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table at ``path`` in full and return the new version's folder.

    An empty input leaves an empty table.
    """
    version = _new_version(path)
    df.write.partitionBy(*(partition_by or [])).parquet(version)
    return version


def read_mart(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Read a stored Parquet mart, optionally only the rows of one ``kind`` (pushed to the scan)."""
    df = spark.read.parquet(current_version(spark, path))
    return df if kind is None else df.where(F.col("kind") == F.lit(kind))


def write_documents(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write one JSON document per row, replacing those at ``path``, and return the new version's folder.

    Struct columns stay nested objects and null fields are left out of the
    document. ``compression`` is that of the files, such as ``gzip``.
    """
    version = _new_version(path)
    df.write.option("ignoreNullFields", True).json(version, compression=compression)
    return version


def count_documents(spark: SparkSession, path: str) -> DataFrame:
    """Number of documents (lines) in a JSON Lines folder, as a one-row DataFrame."""
    return spark.read.text(path).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
