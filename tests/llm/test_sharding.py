import struct
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from scoopline.llm import queries
from scoopline.llm.sharding import jump_hash, read_shards, write_shards
from tests.llm.tables import documents


def shard_of(key, shards):
    """Jump consistent hashing as a loop."""
    b, j = -1, 0
    while j < shards:
        b = j
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        r = ((xxhash.xxh64_intdigest(struct.pack("<q", j), seed) >> 33) + 1) / 2**31
        j = int((b + 1) / r)
    return b


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 48, 1000])
def test_equals_the_loop(spark, shards):
    got = spark.range(-50, 2000).select("id", jump_hash(F.col("id"), shards).alias("shard")).collect()
    assert all(r.shard == shard_of(r.id, shards) for r in got)


def test_one_more_shard_takes_its_share_and_nothing_else_moves(spark):
    moved = spark.range(20000).select(jump_hash(F.col("id"), 16).alias("old"), jump_hash(F.col("id"), 17).alias("new")).where("old != new")
    assert [r["new"] for r in moved.select("new").distinct().collect()] == [16]
    assert abs(moved.count() - 20000 / 17) < 150


def test_shards_hold_all_rows_in_gapless_slots(spark, scratch):
    # A third of the rows share one id, some have none.
    rows = [(7 if i % 3 == 0 else None if i % 50 == 1 else i, f"text {i}") for i in range(3000)]
    table = documents(spark, rows).withColumns({"slot": F.lit("other"), "position": F.lit("other")})
    write_shards(table, f"{scratch}/shards", 16)
    got = read_shards(spark, f"{scratch}/shards", table.schema).collect()
    assert sorted(r.text for r in got) == sorted(text for _, text in rows)
    assert len({r.shard for r in got if r.doc_id is None}) == 1
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_query_and_empty_table(spark, scratch):
    texts = {1: "näh", 2: None, 3: "", 4: "x" * 300000}
    documents(spark, list(texts.items())).write.parquet(f"{scratch}/a/documents.parquet")
    documents(spark, []).write.parquet(f"{scratch}/b/documents.parquet")
    got = queries.sharded_documents(spark, f"{scratch}/a").collect()
    assert {(r.doc_id, r["size"], r.text_crc32, r.law, r.shard, r.grown_shard) for r in got} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key", shard_of(i, 16), shard_of(i, 17)) for i, t in texts.items()}
    assert queries.sharded_documents(spark, f"{scratch}/b").count() == 0
