"""Streaming jobs: the final tables equal the batch queries, also across a stop and restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scoopline.functions.rounding import round_half_even

from scoopline.operators import sales as S
from scoopline.operators import silver as V
from scoopline.sources.tables import load_tables
from scoopline.streaming import daily_revenue as DR
from scoopline.streaming import ingest as I


def split_files(src, folder, parts, shift=0):
    """Write ``src`` as ``parts`` Parquet files in row order; ``shift`` moves rows one file later."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    size = -(-n // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if shift:
        chunks = [chunks[0].slice(0, 0)] + chunks
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_across_a_restart_equals_enriched_sales(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    tickets_dir, lines_dir = f"{scratch}/in_tickets", f"{scratch}/in_lines"
    staged_t, staged_l = f"{scratch}/staged_t", f"{scratch}/staged_l"
    split_files(f"{sf001}/tickets.parquet", staged_t, 6)
    split_files(f"{sf001}/ticket_lines.parquet", staged_l, 6, shift=1)
    os.makedirs(tickets_dir)
    os.makedirs(lines_dir)
    names_t, names_l = sorted(os.listdir(staged_t)), sorted(os.listdir(staged_l))
    state = f"{scratch}/state"
    for upto in (3, len(names_l)):
        for name in names_t[:upto]:
            if not os.path.exists(f"{tickets_dir}/{name}"):
                os.link(f"{staged_t}/{name}", f"{tickets_dir}/{name}")
        for name in names_l[:upto]:
            if not os.path.exists(f"{lines_dir}/{name}"):
                os.link(f"{staged_l}/{name}", f"{lines_dir}/{name}")
        q = I.start_ticket_ingest(spark, tickets_dir, lines_dir, t.customers, t.weather, state,
                                  max_files_per_trigger=1, width=4000)
        q.awaitTermination()
    want = rows(V.enriched_sales(t.tickets, t.ticket_lines, t.customers, t.weather))
    assert rows(I.read_ingested(spark, state)) == want


def test_ingest_batch_replay_is_harmless(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    sink = I.EnrichedSalesSink(f"{scratch}/state", t.customers, t.weather, width=4000)
    batch = I._tagged(t.tickets, t.ticket_lines)
    sink(batch, 0)
    first = rows(I.read_ingested(spark, f"{scratch}/state"))
    sink(batch, 0)
    assert rows(I.read_ingested(spark, f"{scratch}/state")) == first
    assert len(first) == t.tickets.select("ticket_id").distinct().count()


def daily_revenue(spark, sf001):
    daily = S.daily_sales(load_tables(spark, sf001).tickets)
    return daily.select("sale_date", F.col("tickets").cast("long"),
                        F.coalesce(round_half_even(F.col("_sum").cast("double"), 2), F.lit(0.0)).alias("revenue"))


def test_daily_revenue_with_late_and_resent_tickets(spark, sf001, scratch):
    folder = f"{scratch}/in"
    split_files(f"{sf001}/tickets.parquet", folder, 8)
    state = f"{scratch}/state"
    q = DR.start_daily_revenue(spark, folder, state, max_files_per_trigger=2)
    q.awaitTermination()
    want = daily_revenue(spark, sf001)
    assert rows(DR.read_daily_revenue(spark, state)) == rows(want)
    q = DR.start_daily_revenue(spark, folder, state, max_files_per_trigger=2)
    q.awaitTermination()
    assert rows(DR.read_daily_revenue(spark, state)) == rows(want)


def test_streaming_jobs_read_tables_stored_as_folders(spark, sf001, scratch):
    from scoopline import jobs
    source = f"{scratch}/tables"
    os.makedirs(source)
    for name in os.listdir(sf001):
        if name not in ("tickets.parquet", "ticket_lines.parquet"):
            os.symlink(f"{sf001}/{name}", f"{source}/{name}")
    for name in ("tickets.parquet", "ticket_lines.parquet"):
        split_files(f"{sf001}/{name}", f"{source}/{name}", 3)
    assert rows(jobs.streaming_daily_revenue(spark, source)) == rows(daily_revenue(spark, sf001))
    assert jobs.streaming_ticket_ingest(spark, source).count() == jobs.enriched_sales(spark, sf001).count()


def test_daily_revenue_of_shuffled_files_across_a_restart(spark, sf001, scratch):
    staged, folder = f"{scratch}/staged", f"{scratch}/in"
    load_tables(spark, sf001).tickets.orderBy(F.xxhash64("ticket_id")).coalesce(1).write.parquet(f"{scratch}/one")
    one = next(f"{scratch}/one/{n}" for n in os.listdir(f"{scratch}/one") if n.endswith(".parquet"))
    names = [os.path.basename(p) for p in split_files(one, staged, 4)]
    os.makedirs(folder)
    for part in (names[:2], names[2:]):
        for name in part:
            os.link(f"{staged}/{name}", f"{folder}/{name}")
        DR.start_daily_revenue(spark, folder, f"{scratch}/state", max_files_per_trigger=1).awaitTermination()
    assert rows(DR.read_daily_revenue(spark, f"{scratch}/state")) == rows(daily_revenue(spark, sf001))
