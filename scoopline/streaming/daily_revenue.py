"""Daily revenue and tickets from a ticket stream, exact however late or often a ticket arrives.

Each micro-batch appends its tickets to a log partitioned by month of sale. The
dates it touched are then computed again from the log, where copies of a ticket share
its date, and written as the batch's own totals. The daily table takes each
date's totals from the last batch that touched it.

A restart replays an uncommitted batch into the same partitions, so nothing is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from scoopline.functions.money import money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.session import path_exists
from scoopline.sources.schemas import TICKETS
from scoopline.sources.tables import distinct_tickets

TOTALS_SCHEMA = StructType([
    StructField("sale_date", DateType()),
    StructField("tickets", LongType()),
    StructField("revenue", DecimalType(20, 2)),
    StructField("batch_id", LongType()),
])
LOG_SCHEMA = StructType([*TICKETS.fields, StructField("sale_date", DateType()),
                         StructField("sale_month", DateType()), StructField("batch_id", LongType())])


def _write_batch(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def _update_days(state_dir: str):
    log_dir = f"{state_dir}/tickets_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        this_batch = F.lit(batch_id).cast("long")
        tickets = distinct_tickets(batch.where(F.col("ts").isNotNull())).withColumns(
            {"sale_date": F.to_date("ts"), "sale_month": F.trunc("ts", "month"), "batch_id": this_batch})
        _write_batch(tickets.hint("rebalance", "sale_month"), log_dir, ["sale_month", "batch_id"])
        log = spark.read.schema(LOG_SCHEMA).parquet(log_dir).where(F.col("batch_id") <= this_batch)
        touched = log.where(F.col("batch_id") == this_batch).select("sale_month", "sale_date").distinct()
        totals = distinct_tickets(log.join(touched, ["sale_month", "sale_date"], "left_semi"), ["sale_date", "total"]).groupBy(
            "sale_date").agg(
                F.count(F.lit(1)).alias("tickets"),
                F.coalesce(money_sum("total"), F.lit(0)).cast(DecimalType(20, 2)).alias("revenue"),
            ).withColumn("batch_id", this_batch)
        _write_batch(totals, f"{state_dir}/daily_totals", ["batch_id"])
    return handle


def start_daily_revenue(spark: SparkSession, tickets_path: str, state_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        file_pattern: str | None = None) -> StreamingQuery:
    """Start the daily revenue stream over the files of folder ``tickets_path``.

    ``file_pattern`` limits the stream to matching file names. With
    ``available_now`` the query stops once all present files are consumed.
    """
    reader = spark.readStream.schema(TICKETS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(tickets_path).writeStream.foreachBatch(_update_days(state_dir))
              .option("checkpointLocation", f"{state_dir}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Tickets and revenue per sale date; empty before the first batch."""
    path = f"{state_dir}/daily_totals"
    totals = (spark.read.schema(TOTALS_SCHEMA).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], TOTALS_SCHEMA))
    last = F.max(F.struct("batch_id", "tickets", "revenue")).alias("last")
    return totals.groupBy("sale_date").agg(last).select(
        "sale_date", "last.tickets", round_half_even(F.col("last.revenue").cast("double"), 2).alias("revenue"))
