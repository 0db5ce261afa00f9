"""The sales log keeps every row through merges, stops in between and later batches."""

import pytest
from pyspark.sql import functions as F

from scoopline.sources.sales_log import SalesLog
from scoopline.sources.schemas import PRIMARY_KEYS, TICKET_LINES
from scoopline.sources.tables import load_tables


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def lines(spark, data_root):
    return load_tables(spark, f"{data_root}/odd").ticket_lines


@pytest.fixture
def log(spark, scratch, lines):
    log = SalesLog(spark, f"{scratch}/log", TICKET_LINES, PRIMARY_KEYS["ticket_lines"], width=2000)
    for i in range(5):
        log.append(lines.where(F.pmod(F.xxhash64(*lines.columns, F.monotonically_increasing_id()), F.lit(5)) == i))
    return log


def test_merging_leaves_one_row_per_key_in_few_files(log, lines):
    assert rows(log.read()) == rows(lines)
    files = len(log.read().inputFiles())
    assert log.compact()
    merged = rows(log.read())
    assert merged == rows(lines.distinct())
    assert len(log.read().inputFiles()) < files
    assert not log.compact()
    log.append(lines.limit(7))
    assert log.read().count() == len(merged) + 7
    ranges = len(log._parts())
    log.compact()
    assert rows(log.read()) == merged and len(log._parts()) < ranges


@pytest.mark.parametrize("stop_before", ["merged", "replaced", "never"])
def test_a_stop_between_any_two_steps_loses_and_doubles_nothing(spark, log, lines, stop_before, monkeypatch):
    before, create = rows(log.read()), type(spark).createDataFrame
    if stop_before == "merged":
        monkeypatch.setattr(log, "_write", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
    if stop_before == "replaced":
        monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **b: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
    if stop_before != "never":
        with pytest.raises(RuntimeError, match="stopped"):
            log.compact()
        monkeypatch.undo()
        assert type(spark).createDataFrame is create and rows(log.read()) == before
    extra = lines.limit(1).withColumn("ticket_id", F.lit(10**9))
    log.append(extra)
    assert log.read().count() == len(before) + 1
    log.compact()
    assert rows(log.read()) == rows(lines.distinct().union(extra))


def test_batches_that_arrive_during_a_merge_stay(log, lines, monkeypatch):
    write, extra = log._write, lines.limit(3).withColumn("ticket_id", F.lit(1))

    def write_and_append(merged, name):
        write(merged, name)
        write(extra, "batch-99999999999999999999-late")

    monkeypatch.setattr(log, "_write", write_and_append)
    log.compact()
    assert log.read().count() == lines.distinct().count() + 3


def test_of_two_merges_at_once_one_counts(log, lines, monkeypatch):
    write = log._write

    def write_after_another_merge(merged, name):
        monkeypatch.setattr(log, "_write", write)
        log.compact()
        write(merged, name)

    monkeypatch.setattr(log, "_write", write_after_another_merge)
    log.compact()
    assert rows(log.read()) == rows(lines.distinct())


def test_a_repeated_batch_number_and_an_empty_log(spark, scratch, lines):
    log = SalesLog(spark, f"{scratch}/log", TICKET_LINES, PRIMARY_KEYS["ticket_lines"], width=2000)
    assert log.read().count() == 0 and not log.compact()
    for _ in range(2):
        log.append(lines, batch_id=0)
    assert log.read().count() == lines.count()
    assert rows(log.read([1])) == rows(lines.where("ticket_id BETWEEN 2000 AND 3999"))
