"""Physical plans: no Python outside the forecast fit, no cartesian products, pushdown and pruning at the scan."""

import pytest

from scoopline import jobs, oracles

FORECASTING = {"forecast_features", "sales_model_fit", "model_scores", "monthly_sales_forecast",
               "segment_sales_forecast", "product_sales_forecast", "production_plan", "top_production",
               "forecast_card", "production_card", "peak_forecast_tickets", "next_month_revenue",
               "production_today", "production_by_flavor"}
QUERIES = sorted(set(oracles.available()) - {n for n in oracles.available() if n.startswith("_")}) + [
    "approx_basket_quantiles", "approx_monthly_unique_customers"]


def plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        if name not in FORECASTING:
            assert op not in text, f"{name} plans {op}"
    if "BroadcastNestedLoopJoin" in text:
        assert name in {"shift_staffing", "shift_workload", "shift_headcount", "monthly_labor_cost"}


def test_fit_is_the_only_python_step(spark, sf001):
    text = plan(jobs.sales_model_fit(spark, sf001))
    assert "FlatMapGroupsInPandas" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_wholesale_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.wholesale_products(spark, sf001))
    assert "EqualTo(channel,Mayoreo)" in text


def test_only_needed_columns_are_read(spark, sf001):
    monthly = plan(jobs.monthly_sales(spark, sf001))
    assert "ticket_lines.parquet" not in monthly, "the unused line-count join should be pruned"
    text = plan(jobs.enriched_sales(spark, sf001))
    lines_scan = [line for line in text.splitlines() if "ticket_lines.parquet" in line]
    assert lines_scan and all("ReadSchema: struct<ticket_id:bigint,product_id:bigint,flavor_id:bigint>" in line
                              for line in lines_scan)
    perf = plan(jobs.product_performance(spark, sf001))
    assert "channel" not in "".join(line for line in perf.splitlines() if "ticket_lines.parquet" in line)


def test_top_customers_use_a_partition_limit(spark, sf001):
    text = plan(jobs.wholesale_customers(spark, sf001))
    assert "WindowGroupLimit" in text or "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["enriched_sales", "product_performance", "basket_summary", "customer_profiles",
                                  "monthly_sales", "segment_performance", "ticket_totals"])
def test_every_shuffle_of_rows_is_pre_aggregated(spark, sf001, name):
    lines = plan(getattr(jobs, name)(spark, sf001)).splitlines()
    for i, line in enumerate(lines[:-1]):
        if "Exchange hashpartitioning" in line:
            assert "Aggregate(" in lines[i + 1], f"{name}: shuffle without a map-side aggregate: {line.strip()}"


def test_lines_are_counted_once_without_collecting_them_per_ticket(spark, sf001):
    assert "collect_set" not in plan(jobs.product_performance(spark, sf001))


def test_hot_customer_partition_is_split_by_adaptive_execution(spark, sf001):
    from scoopline.operators import silver as V
    from scoopline.sources.tables import load_tables

    # Small data and few source files hide the skew; these settings reproduce what a large input looks like:
    # no broadcast, many map tasks, and partitions measured against a small threshold.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = load_tables(spark, sf001)
        df = V.enriched_sales(t.tickets.repartition(16), t.ticket_lines.repartition(16), t.customers, t.weather)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_year_filter_prunes_the_stored_enriched_table(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from scoopline.operators import silver as V
    from scoopline.plans.refresh import read_enriched
    from scoopline.sources.files import replace_table
    from scoopline.sources.tables import load_tables

    t = load_tables(spark, sf001)
    replace_table(V.enriched_sales(t.tickets, t.ticket_lines, t.customers, t.weather), f"{scratch}/e", ["year"])
    text = plan(read_enriched(spark, f"{scratch}/e").where(F.col("year") == 2023).select("ticket_id", "total"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(year" in scan and "(year" in scan and "= 2023)" in scan
    assert "ReadSchema: struct<ticket_id:bigint,total:double>" in scan


@pytest.mark.parametrize("name,choice", [("week_revenue", {}), ("monthly_revenue", {"year": 2023})])
def test_time_filters_reach_the_ticket_scan(spark, sf001, name, choice):
    text = plan(getattr(jobs, name)(spark, sf001, **choice))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(ts," in scan and "LessThanOrEqual(ts," in scan


def test_segments_read_no_lines_and_join_one_row_per_customer(spark, sf001):
    text = plan(jobs.segment_performance(spark, sf001))
    assert "ticket_lines.parquet" not in text and "product_id" not in text
