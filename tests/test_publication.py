"""Tables published as one set: refused loads, stopped jobs and earlier sets."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from scoopline.plans import publication as P
from scoopline.plans import refresh as R
from scoopline.sources.tables import load_tables


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.001"))


def counts(tables):
    return {name: df.count() for name, df in tables.items()}


def test_readers_see_whole_sets_only(spark, shop, scratch, monkeypatch):
    published = P.PublishedTables(spark, scratch)
    assert published.tables() == {} and published.previous_tables() == {}
    earlier = replace(shop, tickets=shop.tickets.where(F.year("ts") < 2024))
    published.publish(earlier)
    first, reading = counts(published.tables()), published.tables()
    assert len(first) == 13 and first["monthly_sales_forecast"] == 3
    assert {r.previous_rows for r in published.listing().collect()} == {None}

    with pytest.raises(P.LoadRefused, match="tickets is empty"):
        published.publish(replace(shop, tickets=shop.tickets.limit(0)))
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(P, "forecast_refresh_tables_of", stop)
        with pytest.raises(KeyboardInterrupt):
            published.publish(shop)
    assert counts(published.tables()) == first

    published.publish(shop)
    second = counts(published.tables())
    assert second["enriched_sales"] > first["enriched_sales"]
    assert counts(published.previous_tables()) == first == counts(reading)
    assert {r.table_name: (r.row_count, r.previous_rows) for r in published.listing().collect()} == {
        name: (second[name], first[name]) for name in second}


def test_loads_that_the_forecast_could_not_use_are_refused(shop):
    short = replace(shop, tickets=shop.tickets.where(F.to_date("ts") < "2022-01-01"))
    assert P.load_problems(short) == ["tickets cover 12 months, and the forecast needs 13"]
    unsold = replace(shop, ticket_lines=shop.ticket_lines.withColumn("product_id", F.lit(0).cast("long")))
    assert P.load_problems(unsold) == ["no product of the catalog was sold"]
    assert P.load_problems(shop) == []


def test_a_load_works_out_the_product_sums_once(spark, shop, scratch, monkeypatch):
    made, performance = [], R.P.product_performance
    monkeypatch.setattr(R.P, "product_performance", lambda *a: made.append(a) or performance(*a))
    P.PublishedTables(spark, scratch).publish(shop)
    assert len(made) == 1
