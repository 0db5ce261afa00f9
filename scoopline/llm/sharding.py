"""Shards of a corpus that grow without moving documents between old shards.

Jump consistent hashing finds a key's shard by arithmetic alone: a pseudo-random
sequence, seeded by the key, says at which shard counts the key moves on to the
newest shard. Appending a shard therefore takes rows only into the new shard, just
its fair share of them, and there is no table of assignments to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from scoopline.llm.storage import with_position

# Jumps that are tried for every key; the expected number is the logarithm of the number of shards.
USUAL_JUMPS = 48


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of ``key`` among ``shards``.

    A key at shard b moves next when there are (b + 1) / r shards, rounded down,
    with r drawn from (0, 1] by hashing key and b. The shard is the last one
    reached below ``shards``. A null key has a shard like any other.
    """
    def jumped(state: Column, _: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        after = F.least(F.floor((state["next"] + 1) / drawn), F.lit(shards).cast("long"))
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), after.alias("next")))

    def after_jumps(start: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jumped)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = after_jumps(start, min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual["shard"].cast("int")
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(after_jumps(usual, shards)["shard"]).cast("int")


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``rows`` to a new folder ``path`` with one folder ``shard=N`` for each of the ``shards`` by ``key``.

    All columns are kept, but for one named ``shard``, which is replaced. Spark
    evens out the files: a large shard gets several, also where one key holds
    most rows.
    """
    placed = rows.withColumn("shard", jump_hash(F.col(key), shards))
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType, columns: list[Column | str] | None = None) -> DataFrame:
    """The shards at ``path`` with each row's ``shard`` and ``slot``, its place there, from 0.

    ``schema`` is that of the rows written. ``columns`` are read instead of all of
    them; figures of long texts are best taken here, so that no text is moved. An
    empty table has no rows.
    """
    stored = StructType([f for f in schema.fields if f.name.lower() not in ("shard", "slot")]).add("shard", IntegerType())
    rows = spark.read.schema(stored).parquet(path)
    return with_position(rows, ["shard"], columns and [*columns, "shard"]).withColumnRenamed("position", "slot")
