"""Range-partitioned reads from a relational database over JDBC.

Large tables are split into ``num_partitions`` parallel reads by ranges of a
numeric key. The bounds are the key's minimum and maximum, which the database
computes in a pushed-down query, so every row falls in exactly one range
(Spark's first and last ranges are open-ended, and rows with a null key go to
the first one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """Minimum and maximum of ``column``, computed by the database; None for an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, num_partitions: int = 8, fetch_size: int = 10000) -> DataFrame:
    """Read a whole table, in parallel key ranges when ``partition_column`` is given.

    Column names are lower-cased.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    bounds = key_bounds(spark, url, table, partition_column, props) if partition_column else None
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                             numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=props)
    return df.toDF(*[c.lower() for c in df.columns])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               batch_size: int = 10000) -> None:
    """Write rows into a database table in batches."""
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties)


def landed_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows landed per table, read back from the written Parquet folders."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
