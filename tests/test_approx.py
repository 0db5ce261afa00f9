"""Approximate queries stay within their stated error against exact answers."""

import bisect

from pyspark.sql import functions as F

from scoopline import jobs
from scoopline.operators import baskets as B
from scoopline.sources.tables import load_tables


def test_basket_quantiles_are_observed_totals_within_one_percent_rank(spark, sf001):
    t = load_tables(spark, sf001)
    totals = sorted(float(r[0]) for r in B.baskets(t.ticket_lines, t.tickets).where(F.col("total").isNotNull())
                    .select("total").collect())
    n = len(totals)
    got = jobs.approx_basket_quantiles(spark, sf001).first()
    for q, value in ((0.25, got.p25_ticket), (0.5, got.median_ticket), (0.75, got.p75_ticket)):
        assert value in set(totals)
        lo, hi = bisect.bisect_left(totals, value), bisect.bisect_right(totals, value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_monthly_distinct_customers_within_five_percent(spark, sf001):
    exact = {(r.year, r.month): (r.tickets, r.unique_customers) for r in jobs.monthly_sales(spark, sf001).collect()}
    got = jobs.approx_monthly_unique_customers(spark, sf001).collect()
    assert {(r.year, r.month) for r in got} == set(exact)
    for r in got:
        tickets, uc = exact[(r.year, r.month)]
        assert r.tickets == tickets
        assert abs(r.unique_customers_estimate - uc) <= 0.05 * uc
