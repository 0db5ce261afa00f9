"""Invariants that hold on any data: totals agree across marts, shares sum to 100, ranks are 1..n."""

import pytest
from pyspark.sql import functions as F

from scoopline import jobs
from scoopline.sources.tables import load_tables


def exact_sum(df, col):
    return float(df.agg(F.sum(F.col(col).cast("decimal(30,2)"))).first()[0] or 0)


def test_revenue_agrees_across_month_week_day_and_tickets(spark, sf001):
    monthly = exact_sum(jobs.monthly_sales(spark, sf001), "total_sales")
    weekly = exact_sum(jobs.weekly_sales(spark, sf001), "total_sales")
    daily = exact_sum(jobs.daily_sales_weather(spark, sf001), "revenue")
    t = load_tables(spark, sf001).tickets.dropDuplicates(["ticket_id"]).where(F.col("ts").isNotNull())
    assert monthly == weekly == daily == exact_sum(t, "total")


@pytest.mark.parametrize("name,col", [("segment_performance", "revenue_share_pct"), ("payment_mix", "tx_share_pct"),
                                      ("payment_mix", "amount_share_pct"), ("basket_distribution", "basket_share_pct")])
def test_shares_sum_to_about_100(spark, sf001, name, col):
    total = getattr(jobs, name)(spark, sf001).agg(F.sum(col)).first()[0]
    assert total == pytest.approx(100.0, abs=0.05)


def test_production_mix_sums_to_about_100(spark, sf001):
    assert jobs.production_plan(spark, sf001).agg(F.sum("mix_pct")).first()[0] == pytest.approx(100.0, abs=0.5)


@pytest.mark.parametrize("name,col", [("product_performance", "sales_rank"), ("wholesale_products", "rank"),
                                      ("wholesale_customers", "rank")])
def test_ranks_run_one_to_n(spark, sf001, name, col):
    ranks = sorted(r[0] for r in getattr(jobs, name)(spark, sf001).select(col).collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_quartiles_are_ordered(spark, sf001):
    r = jobs.basket_summary(spark, sf001).first()
    assert r.p25_ticket <= r.median_ticket <= r.p75_ticket <= r.max_ticket


def test_line_counts_agree(spark, sf001):
    enriched = jobs.enriched_sales(spark, sf001).agg(F.sum("line_count")).first()[0]
    totals = jobs.ticket_totals(spark, sf001)
    known = totals.join(load_tables(spark, sf001).tickets.select("ticket_id").distinct(), "ticket_id", "left_semi")
    assert enriched == known.agg(F.sum("line_count")).first()[0]
    assert jobs.basket_distribution(spark, sf001).agg(F.sum("baskets")).first()[0] == totals.count()


def test_segment_revenue_within_total(spark, sf001):
    segments = exact_sum(jobs.segment_performance(spark, sf001), "total_revenue")
    assert segments <= exact_sum(jobs.monthly_sales(spark, sf001), "total_sales") + 0.01
