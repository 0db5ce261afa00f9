"""Marts that are kept current batch by batch equal a full refresh, however the sales arrive."""

import pytest
from pyspark.sql import functions as F

from scoopline import jobs
from scoopline.operators.union import long_form
from scoopline.plans.incremental import MART_KEYS, IncrementalMarts
from scoopline.sources.tables import load_tables


def values(marts):
    rows = [tuple(r) for r in long_form(marts, MART_KEYS).collect()]
    out = {r[:3]: r[3:] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    """What a full refresh over all rows gives, per data set."""
    return {name: values({mart: getattr(jobs, mart)(spark, f"{data_root}/{name}") for mart in MART_KEYS})
            for name in ("sf0.001", "odd")}


@pytest.mark.parametrize(("name", "seed"), [("sf0.001", 1), ("odd", 2)])
def test_any_split_gives_the_marts_of_a_full_refresh(spark, data_root, scratch, refreshed, name, seed):
    t = load_tables(spark, f"{data_root}/{name}")
    # Narrow ranges of ids, so that a batch touches some of many.
    marts = IncrementalMarts(spark, scratch, t, width=500)
    part = F.pmod(F.xxhash64(F.lit(seed), "ticket_id"), F.lit(3))
    line_part = F.pmod(F.xxhash64(F.lit(seed), "ticket_id", "product_id"), F.lit(3))
    batches = [(t.tickets.where(part == i), t.ticket_lines.where(line_part == i)) for i in range(3)]
    assert all(marts.apply(*batch) for batch in batches)
    stored = values(marts.marts())
    assert stored == refreshed[name]
    assert not marts.apply(*batches[1])
    assert values(marts.marts()) == stored


def test_a_failed_batch_leaves_the_marts_and_can_be_applied_again(spark, data_root, scratch, refreshed, monkeypatch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    early = F.col("ts") < F.lit("2023-01-01").cast("timestamp_ntz")
    marts = IncrementalMarts(spark, scratch, t)
    marts.apply(t.tickets.where(early), t.ticket_lines)
    stored, write = values(marts.marts()), IncrementalMarts._write

    def stop(self, rows, name, *rest):
        if name == "marts/payment_mix":
            raise RuntimeError("stopped for the test")
        return write(self, rows, name, *rest)

    monkeypatch.setattr(IncrementalMarts, "_write", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        marts.apply(t.tickets, t.ticket_lines)
    monkeypatch.undo()
    assert values(marts.marts()) == stored
    marts.apply(t.tickets, t.ticket_lines)
    assert values(marts.marts()) == refreshed["sf0.001"]


def test_a_batch_reads_only_its_own_ranges_of_tickets(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    marts = IncrementalMarts(spark, scratch, t, width=500)
    marts.apply(t.tickets, t.ticket_lines)
    known = marts._known("tickets", marts._batches(), [2])
    assert len(known.inputFiles()) > 4
    read = known.select(F.input_file_name().alias("f")).distinct().collect()
    assert read and all("bucket=2/" in r.f for r in read)


def test_baskets_are_worked_out_once_before_and_once_after_a_batch(spark, data_root, scratch, monkeypatch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    marts, made = IncrementalMarts(spark, scratch, t), []
    monkeypatch.setattr(IncrementalMarts, "_write", lambda self, rows, name, *rest, write=IncrementalMarts._write: (
        made.append(name), write(self, rows, name, *rest))[1])
    early = F.col("ts") < F.lit("2023-01-01").cast("timestamp_ntz")
    marts.apply(t.tickets.where(early), t.ticket_lines)
    marts.apply(t.tickets, t.ticket_lines)
    assert [name for name in made if name.startswith("baskets")] == ["baskets", "baskets_before", "baskets"]


def test_no_sales_at_all(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    marts = IncrementalMarts(spark, scratch, t)
    assert not marts.apply(t.tickets.limit(0), t.ticket_lines.limit(0))
    with pytest.raises(FileNotFoundError):
        marts.marts()
