"""Keep the enriched sales table current from streams of tickets and lines.

Tickets and lines arrive as files in a folder each, read in file order. Both
streams are merged into one and every micro-batch is handled by
``foreachBatch``:

1. The batch's tickets and lines are appended to two logs, under the batch's
   number. A batch that is run again after a failure isn't added twice.
   :meth:`EnrichedSalesSink.compact` merges the many small files that batches
   leave, also while the stream runs.
2. The buckets the batch touched are recomputed from the logs: tickets and
   lines are de-duplicated, lines counted per ticket, customers and weather
   joined, and those bucket partitions of the enriched table overwritten.

Progress is Spark's checkpoint under the state folder; a restart resumes from
the last committed batch and replays an uncommitted one, which steps 1 and 2
make harmless. Lines that arrive before or after their ticket are counted
whenever they arrive, because the bucket is recomputed from everything logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoopline.operators.silver import ENRICHED_COLUMNS, enrich_tickets, line_counts
from scoopline.session import path_exists
from scoopline.plans.upsert import in_buckets, stored_schema
from scoopline.sources.sales_log import BUCKET, BUCKET_WIDTH, SalesLog, bucket_of
from scoopline.sources.schemas import PRIMARY_KEYS, SOURCE_SCHEMAS, TICKET_LINES, TICKETS
from scoopline.sources.tables import distinct_tickets

KIND = "_kind"


def _tagged(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream holding both record shapes, told apart by ``_kind``."""
    t = tickets.withColumn(KIND, F.lit("tickets"))
    l = lines.withColumn(KIND, F.lit("ticket_lines"))
    return t.unionByName(l, allowMissingColumns=True)


class EnrichedSalesSink:
    """The ``foreachBatch`` handler that maintains the logs and the enriched table."""

    def __init__(self, state_dir: str, customers: DataFrame, weather: DataFrame, width: int = BUCKET_WIDTH):
        self.state_dir = state_dir
        self.customers = customers
        self.weather = weather
        self.width = width
        self.enriched = f"{state_dir}/enriched"

    def logs(self, spark: SparkSession) -> dict[str, SalesLog]:
        """The logs of tickets and lines."""
        return {name: SalesLog(spark, f"{self.state_dir}/{name}_log", SOURCE_SCHEMAS[name], PRIMARY_KEYS[name], self.width)
                for name in ("tickets", "ticket_lines")}

    def compact(self, spark: SparkSession) -> None:
        """Merge the logs' small files into few and drop copies."""
        for log in self.logs(spark).values():
            log.compact()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn(BUCKET, bucket_of(F.col("ticket_id"), self.width)).persist()
        try:
            touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
            if not touched:
                return
            logs = self.logs(spark)
            for name, log in logs.items():
                log.append(batch.where(F.col(KIND) == name), batch_id)
            all_tickets = distinct_tickets(logs["tickets"].read(touched))
            all_lines = logs["ticket_lines"].read(touched)
            enriched = enrich_tickets(all_tickets, line_counts(all_lines), self.customers, self.weather)
            (in_buckets(enriched.withColumn(BUCKET, bucket_of(F.col("ticket_id"), self.width)), self.width)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET).parquet(self.enriched))
        finally:
            batch.unpersist()


def start_ticket_ingest(spark: SparkSession, tickets_path: str, lines_path: str, customers: DataFrame,
                        weather: DataFrame, state_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, width: int = BUCKET_WIDTH,
                        ticket_files: str | None = None, line_files: str | None = None) -> StreamingQuery:
    """Start the ingest stream over the files of folders ``tickets_path`` and ``lines_path``.

    ``ticket_files`` and ``line_files`` limit each stream to matching file
    names, so both may read one shared folder. With ``available_now`` the
    query stops once all present files are consumed.
    """
    reader_t = spark.readStream.schema(TICKETS)
    reader_l = spark.readStream.schema(TICKET_LINES)
    if ticket_files:
        reader_t = reader_t.option("pathGlobFilter", ticket_files)
    if line_files:
        reader_l = reader_l.option("pathGlobFilter", line_files)
    if max_files_per_trigger:
        reader_t = reader_t.option("maxFilesPerTrigger", max_files_per_trigger)
        reader_l = reader_l.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = _tagged(reader_t.parquet(tickets_path), reader_l.parquet(lines_path))
    writer = (stream.writeStream.foreachBatch(EnrichedSalesSink(state_dir, customers, weather, width))
              .option("checkpointLocation", f"{state_dir}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """The enriched table the stream keeps, in its column order; empty before the first batch with rows."""
    if not path_exists(spark, f"{state_dir}/enriched"):
        return spark.createDataFrame([], stored_schema()).select(*ENRICHED_COLUMNS)
    return spark.read.schema(stored_schema()).parquet(f"{state_dir}/enriched").select(*ENRICHED_COLUMNS)
