"""Jobs that write tables: bronze load, refreshes, document export, quarantine and keyed merges."""

import json
import os
import glob

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from scoopline import jobs
from scoopline.operators import quality as Q
from scoopline.operators import silver as V
from scoopline.plans import cards as K
from scoopline.plans import refresh as R
from scoopline.plans import upsert as U
from scoopline.sources.files import current_version, read_csv, read_mart, write_csv
from scoopline.sources.schemas import TICKETS
from scoopline.sources.tables import load_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bronze_load_counts_every_stored_row(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in R.bronze_load(spark, sf001, scratch).collect()}
    census = {r.table_name: r.row_count for r in jobs.table_census(spark, sf001).collect() if r.table_name}
    assert counts == census
    again = {r.table_name: r.row_count for r in R.bronze_load(spark, sf001, scratch).collect()}
    assert again == counts
    stored = read_mart(spark, f"{scratch}/bronze/tickets")
    assert stored.columns == ["ticket_id", "ts", "customer_id", "payment_method", "total"]


def test_etl_refresh_twice_writes_identical_tables(spark, sf001, scratch):
    first = {r.table_name: r.row_count for r in R.etl_refresh(spark, sf001, scratch).collect()}
    assert len(first) == 11
    snapshot = rows(read_mart(spark, f"{scratch}/gold/product_performance"))
    second = {r.table_name: r.row_count for r in R.etl_refresh(spark, sf001, scratch).collect()}
    assert first == second
    assert rows(read_mart(spark, f"{scratch}/gold/product_performance")) == snapshot
    assert first["enriched_sales"] == jobs.enriched_sales(spark, sf001).count()
    stored = R.read_enriched(spark, f"{scratch}/silver/enriched_sales")
    assert rows(stored) == rows(jobs.enriched_sales(spark, sf001))


def test_forecast_refresh_writes_both_tables(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in R.forecast_refresh(spark, sf001, scratch).collect()}
    assert counts == {"monthly_sales_forecast": 3, "production_plan": jobs.product_performance(spark, sf001).count()}


def test_forecast_refresh_with_short_history_writes_nothing(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    short = t.tickets.where(F.col("ts") < F.lit("2021-07-01").cast("timestamp_ntz"))
    src = f"{scratch}/src"
    for name, df in t.as_dict().items():
        (short if name == "tickets" else df).write.parquet(f"{src}/{name}.parquet")
    with pytest.raises(Exception, match="at least 13 months"):
        R.forecast_refresh(spark, src, f"{scratch}/lake")
    assert not os.path.exists(f"{scratch}/lake/forecast")


def test_document_export_keeps_nesting_and_drops_nulls(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in R.mart_document_export(spark, sf001, scratch).collect()}
    assert len(counts) == 13
    assert counts["customer_profiles"] == jobs.customer_profiles(spark, sf001).count()
    first = sorted(glob.glob(f"{scratch}/documents/customer_profiles/*/*.json"))[0]
    doc = json.loads(open(first).readline())
    assert isinstance(doc["summary"], dict) and "total_spent" in doc["summary"]
    plan = sorted(glob.glob(f"{scratch}/documents/production_plan/*/*.json"))[0]
    assert isinstance(json.loads(open(plan).readline())["basis"], dict)
    for line in open(sorted(glob.glob(f"{scratch}/documents/wholesale_mart/*/*.json"))[0]):
        assert None not in json.loads(line).values()


def test_ticket_documents_are_compressed_and_complete(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in R.mart_document_export(spark, sf001, scratch).collect()}
    folder = current_version(spark, f"{scratch}/documents/enriched_sales")
    assert glob.glob(f"{scratch}/documents/enriched_sales/*/*.json.gz")
    assert not glob.glob(f"{scratch}/documents/enriched_sales/*/*.json")
    assert spark.read.json(folder).select("ticket_id").distinct().count() == counts["enriched_sales"]


def test_dashboard_refresh_reads_the_raw_tables_once(spark, sf001, scratch, monkeypatch):
    loads = []
    monkeypatch.setattr(R, "load_tables", lambda *a: loads.append(a) or load_tables(*a))
    K.store_dashboard_tables(spark, sf001, f"{scratch}/lake")
    assert len(loads) == 1
    plan = rows(read_mart(spark, f"{scratch}/lake/forecast/production_plan"))
    assert plan == rows(jobs.production_plan(spark, sf001))


def test_merge_keeps_no_checkpoint_of_whole_rows(spark, sf001, scratch, monkeypatch):
    t = load_tables(spark, sf001)
    monkeypatch.delattr(DataFrame, "checkpoint")
    for _ in range(2):
        U.merge_tickets(spark, t.tickets.limit(100), t.ticket_lines, t.customers, t.weather, f"{scratch}/merged")
    assert U.read_merged(spark, f"{scratch}/merged").count() <= 100


def test_constraint_check_quarantines_violations(spark, sf001, scratch):
    counts = {(r.table_name, r.rule): r.violating_rows for r in R.constraint_check(spark, sf001, scratch).collect()}
    t = load_tables(spark, sf001)
    lines = t.ticket_lines
    dup = lines.groupBy("ticket_id", "product_id", "flavor_id").count().where("count > 1").agg(F.sum("count")).first()[0]
    assert counts[("ticket_lines", "duplicate_key")] == dup
    orphan = lines.join(t.tickets.select("ticket_id").distinct(), "ticket_id", "left_anti").unionByName(
        lines.join(t.products.select("product_id"), "product_id", "left_anti")).distinct()
    expected_orphans = lines.join(orphan.select("ticket_id", "product_id", "flavor_id").distinct(),
                                  ["ticket_id", "product_id", "flavor_id"], "left_semi").count()
    assert counts[("ticket_lines", "orphan")] == expected_orphans
    stored = read_mart(spark, f"{scratch}/quarantine/ticket_lines")
    assert stored.where(F.col("rule") == "orphan").count() == expected_orphans


@pytest.mark.parametrize("order", ["forward", "reverse"])
def test_upsert_matches_enriched_sales_for_any_split(spark, sf001, scratch, order):
    t = load_tables(spark, sf001)
    batches = [t.tickets.where(F.col("ticket_id") % 3 == k) for k in range(3)]
    if order == "reverse":
        batches = batches[::-1]
    target = f"{scratch}/merged"
    for b in batches + batches[:1]:
        U.merge_tickets(spark, b, t.ticket_lines, t.customers, t.weather, target, width=5000)
    assert rows(U.read_merged(spark, target)) == rows(V.enriched_sales(t.tickets, t.ticket_lines, t.customers, t.weather))


def test_csv_round_trip_turns_empty_fields_into_null(spark, scratch):
    df = spark.createDataFrame([(1, None, 2, "QR", None), (2, None, None, None, None)], TICKETS)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", TICKETS)
    assert rows(back) == rows(df)


def test_key_violation_count_matches_constraint_rule(spark, sf001):
    t = load_tables(spark, sf001)
    kv = Q.key_violations(t.ticket_lines).where(
        F.col("ticket_id").isNotNull() & F.col("product_id").isNotNull() & F.col("flavor_id").isNotNull())
    total = kv.agg(F.sum("rows")).first()[0]
    viol = Q.constraint_violations({"ticket_lines": t.ticket_lines, "tickets": t.tickets, "products": t.products})
    assert viol["ticket_lines"].where(F.col("rule") == "duplicate_key").count() == total


def test_read_mart_filters_one_kind(spark, sf001, scratch):
    from scoopline.sources.files import replace_table
    replace_table(jobs.period_sales_mart(spark, sf001), f"{scratch}/mart")
    weekly = read_mart(spark, f"{scratch}/mart", "semanal")
    assert weekly.count() == jobs.weekly_sales(spark, sf001).count()
    assert {r.kind for r in weekly.select("kind").distinct().collect()} == {"semanal"}


def test_line_detail_preview_keeps_the_first_lines_by_key(spark, sf001):
    t = load_tables(spark, sf001)
    full = V.sales_line_detail(t.tickets, t.ticket_lines, t.customers, t.products, t.weather)
    preview = V.sales_line_detail(t.tickets, t.ticket_lines, t.customers, t.products, t.weather, limit=100).collect()
    assert len(preview) == 100
    want = full.orderBy("ticket_id", "product_id", "flavor_id").limit(100).collect()
    assert [tuple(r) for r in preview] == [tuple(r) for r in want]


def test_a_smaller_load_leaves_no_old_rows_and_old_counts_stay(spark, sf001, scratch):
    small = f"{scratch}/small"
    for name, df in load_tables(spark, sf001).as_dict().items():
        df.limit(5).write.parquet(f"{small}/{name}.parquet")
    first = jobs.bronze_load(spark, sf001)
    before = rows(first)
    assert {r.row_count for r in jobs.bronze_load(spark, small).collect()} == {5}
    assert read_mart(spark, f"{jobs._lake(spark)}/bronze/tickets").count() == 5
    assert rows(first) == before


def test_an_unfinished_version_is_not_the_table(spark, scratch):
    from scoopline.sources.files import replace_table
    kept = replace_table(spark.range(3), f"{scratch}/t")
    os.makedirs(f"{scratch}/t/version-99999999999999999999-00000000")
    assert current_version(spark, f"{scratch}/t").endswith(kept)
    with pytest.raises(FileNotFoundError):
        current_version(spark, f"{scratch}/none")


def test_stored_cards_equal_the_cards_over_raw_tables(spark, sf001, scratch):
    from scoopline.plans.cards import CARDS, stored_card
    R.etl_refresh(spark, sf001, scratch)
    R.forecast_refresh(spark, sf001, scratch)
    for name, (_, table, _) in CARDS.items():
        stored = stored_card(spark, scratch, name)
        if table.startswith("forecast/"):
            assert stored.count() > 0, name
            continue
        raw = getattr(jobs, name)(spark, sf001)
        assert stored.columns == raw.columns, name
        assert sorted(map(str, stored.collect())) == sorted(map(str, raw.collect())), name
    plan = stored_card(spark, scratch, "week_revenue", period="2023-W10")
    assert plan.first() == jobs.week_revenue(spark, sf001, "2023-W10").first()
    assert not [f for f in plan.inputFiles() if "tickets" in f]
