"""Keyed merge of ticket batches into the enriched sales table.

The table is partitioned by a ticket bucket, ``ticket_id div bucket_width``.
A merge rewrites only the buckets its batch touches: the stored rows of those
buckets minus the batch's ticket ids, plus the batch's enriched rows. Ticket
ids are assigned in arrival order, so a batch touches few buckets however large
the table grows, and re-sent or late tickets replace their row instead of
adding one. Rows sharing a ticket_id are identical, so the result depends
neither on how tickets are split into batches nor on their order, and merging a
batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from scoopline.operators.silver import ENRICHED_COLUMNS, ENRICHED_SCHEMA, enrich_tickets, line_counts
from scoopline.session import new_run_dir, path_exists
from scoopline.sources.sales_log import BUCKET, BUCKET_WIDTH, bucket_of
from scoopline.sources.tables import distinct_tickets

# Files that a write leaves per bucket at most.
SLICES = 4


def in_buckets(rows: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """``rows`` grouped for a write by bucket: a few slices of ticket ids per bucket, so few files."""
    return rows.repartition(BUCKET, F.floor(F.col("ticket_id") * SLICES / F.lit(width)))


def stored_schema() -> StructType:
    """Schema of the stored table: the enriched columns plus the bucket."""
    return StructType(list(ENRICHED_SCHEMA.fields)).add(BUCKET, LongType())


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged enriched table, in its column order; empty before the first merge."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], stored_schema()).select(*ENRICHED_COLUMNS)
    return spark.read.schema(stored_schema()).parquet(target).select(*ENRICHED_COLUMNS)


def merge_tickets(spark: SparkSession, batch: DataFrame, lines: DataFrame, customers: DataFrame,
                  weather: DataFrame, target: str, width: int = BUCKET_WIDTH) -> None:
    """Insert or replace the batch's tickets, by ticket_id, in the table at ``target``.

    The list of touched buckets is collected to the driver; it is bounded by
    the number of buckets, not by the rows. When the table exists, the
    rows of those buckets that stay are stored beside it before the buckets are
    overwritten. Lines are read for the
    batch's range of ticket ids, which the scan can skip by.
    """
    tickets = distinct_tickets(batch)
    ids = tickets.select("ticket_id")
    low, high = batch.agg(F.min("ticket_id"), F.max("ticket_id")).first()
    counts = line_counts(lines.where(F.col("ticket_id").between(low, high)))
    fresh = enrich_tickets(tickets, counts, customers, weather).withColumn(BUCKET, bucket_of(F.col("ticket_id"), width))
    touched = [r[0] for r in batch.select(bucket_of(F.col("ticket_id"), width).alias(BUCKET)).distinct().collect()]
    if not touched:
        return
    rows = in_buckets(fresh.select(*stored_schema().fieldNames()), width)
    if path_exists(spark, target):
        # Only ids are shuffled to find the stored tickets that stay; their rows keep the order of the files.
        beside = new_run_dir(spark, "merged-tickets")
        existing = spark.read.schema(stored_schema()).parquet(target).where(F.col(BUCKET).isin(touched))
        existing.select("ticket_id").join(ids, "ticket_id", "left_anti").write.parquet(f"{beside}/ids")
        staying = spark.read.schema("ticket_id long").parquet(f"{beside}/ids")
        existing.join(staying, "ticket_id", "left_semi").select(*stored_schema().fieldNames()).write.parquet(f"{beside}/rows")
        rows = rows.unionByName(spark.read.schema(stored_schema()).parquet(f"{beside}/rows"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target))
