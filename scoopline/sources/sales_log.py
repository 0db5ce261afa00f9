"""An append-only log of sales rows that can be merged into few files while it is read and written.

Every batch adds a folder, partitioned by a range of ticket ids. A merge takes the
ranges that new batches added to, writes each of them anew into few files with one
row per key, and then records which folders' ranges these replace. Only with that
record complete do readers change over, all at once; before, the merged files don't
count. Batches that arrive meanwhile aren't in the record and stay. So a stop between
any two steps loses and doubles nothing, and a stopped merge can simply be run again.
Nothing is deleted here; replaced files may go once no reader needs them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoopline.session import matching_paths

BUCKET = "bucket"
# Ticket ids per range. Ids are given in order of arrival, so a batch touches few ranges.
BUCKET_WIDTH = 1_000_000


def bucket_of(ticket_id: F.Column, width: int = BUCKET_WIDTH) -> F.Column:
    """The range of ticket ids that a row is stored under."""
    return F.floor(ticket_id / F.lit(width)).cast("long")


class SalesLog:
    """The log at ``path`` of rows with ``schema``; rows equal in ``key`` are copies of one. One merge at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], width: int = BUCKET_WIDTH):
        self.spark, self.path, self.schema, self.key, self.width = spark, path, schema, key, width

    def _write(self, rows: DataFrame, name: str) -> None:
        bucketed = rows.select(*self.schema.fieldNames()).withColumn(BUCKET, bucket_of(F.col("ticket_id"), self.width))
        bucketed.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{self.path}/{name}")

    def _complete(self, pattern: str) -> list[str]:
        return sorted(p.rsplit("/", 2)[1] for p in matching_paths(self.spark, f"{self.path}/{pattern}/_SUCCESS"))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add a batch. One with a ``batch_id`` that the log already holds changes nothing."""
        name = f"batch-{time.time_ns() if batch_id is None else batch_id:020d}"
        if batch_id is None or not self._complete(f"{name}-*"):
            self._write(rows, f"{name}-{uuid.uuid4().hex[:8]}")

    def _parts(self) -> set[str]:
        """The folders that make up the log now, as ``<batch or merge>/bucket=<range>``."""
        def of(folder: str) -> set[str]:
            return {"/".join(p.rsplit("/", 2)[1:]) for p in matching_paths(self.spark, f"{self.path}/{folder}/{BUCKET}=*")}

        complete = set(self._complete("batch-*"))
        parts = {p for p in of("batch-*") if p.split("/")[0] in complete}
        for name in self._complete("replaced-*"):
            replaced = {r["part"] for r in self.spark.read.parquet(f"{self.path}/{name}").collect()}
            # A merge whose sources another one has replaced already doesn't count.
            if replaced <= parts:
                parts = parts - replaced | of(name.replace("replaced", "merged", 1))
        return parts

    def _read(self, parts: set[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p}" for p in sorted(parts)])

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows of the log, or only those in some ranges of ticket ids."""
        wanted = None if buckets is None else {f"{BUCKET}={b}" for b in buckets}
        return self._read({p for p in self._parts() if wanted is None or p.split("/")[1] in wanted})

    def compact(self) -> bool:
        """Merge all ranges that batches have added to; False if there is none.

        Afterwards such a range has one row per key and as many files as its amount
        of data calls for. Ranges without new batches are left as they are.
        """
        parts = self._parts()
        added = {p.split("/")[1] for p in parts if p.startswith("batch-")}
        if not added:
            return False
        scattered = {p for p in parts if p.split("/")[1] in added}
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._write(self._read(scattered).dropDuplicates(self.key), f"merged-{name}")
        self.spark.createDataFrame([(p,) for p in sorted(scattered)], "part string").coalesce(1).write.parquet(
            f"{self.path}/replaced-{name}")
        return True
