"""Cards over small hand-made marts: values and order. All figures are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoopline.functions.calendar import calendar_parts, in_week, in_year, period_week
from scoopline.operators import dashboard as D


def listed(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def forecast(spark):
    return spark.createDataFrame(
        [(2025, 2, "Febrero", 900.5, 90, 32.16, 0.8), (2024, 12, "Diciembre", 1200.0, 110, 38.71, 0.8),
         (2025, 1, "Enero", 1000.0, 130, 32.26, 0.8)],
        "year int, month int, month_name string, total_sales double, tickets long, daily_sales double, r2_model double")


@pytest.fixture(scope="module")
def plan(spark):
    return spark.createDataFrame(
        [("2024-12", "Mango", "Litro", 3, 10.0, 4.1), ("2024-12", "Fresa", "Cono", 1, 50.0, 20.2),
         ("2024-12", "Mango", "Cono", 2, 40.0, 17.3)],
        "period string, flavor string, category string, sales_rank int, mix_pct double, suggested_daily_units double")


def test_forecast_cards(forecast):
    assert [r[0] for r in listed(D.forecast_card(forecast))] == ["Diciembre", "Enero", "Febrero"]
    assert listed(D.peak_forecast_tickets(forecast)) == [(130,)]
    assert listed(D.next_month_revenue(forecast)) == [("Diciembre", 1200.0)]
    assert listed(D.next_month_revenue(forecast, 2025, 2)) == [("Febrero", 900.5)]
    assert listed(D.next_month_revenue(forecast, month=1)) == [("Enero", 1000.0)]
    assert listed(D.peak_forecast_tickets(forecast.limit(0))) == []


def test_production_cards(plan):
    assert sorted(listed(D.production_card(plan)))[0] == ("2024-12", "Fresa", "Cono", 1, 50.0, 20.2)
    assert [(r[0], r[5]) for r in listed(D.production_today(plan))] == [("Fresa", 1), ("Mango", 2), ("Mango", 3)]
    assert listed(D.production_by_flavor(plan)) == [("Mango", 21.4), ("Fresa", 20.2)]


def test_cards_are_listed_in_order(spark):
    mix = spark.createDataFrame([("QR", 0.0, 0.0, 9, 90.0), ("Tarjeta", 0.03, 6.0, 4, 200.0), ("Efectivo", 0.0, 1.0, 7, 70.0)],
                                "payment_method string, fee_rate double, fee_cost double, transactions long, amount double")
    assert [r[0] for r in listed(D.payment_transactions(mix))] == ["QR", "Efectivo", "Tarjeta"]
    assert [r[0] for r in listed(D.payment_fees(mix))] == ["Tarjeta", "Efectivo", "QR"]
    sold = spark.createDataFrame([(1, "Mango", "Cono", 5, 50.0, 0.2), (2, "Fresa", "Litro", 9, 20.0, 0.5), (3, "Nuez", "Cono", 7, 10.0, 0.3)],
                                 "product_id long, flavor string, category string, units long, revenue double, margin_ratio double")
    assert [r[0] for r in listed(D.popular_products(sold))] == [2, 3, 1]
    assert [r[0] for r in listed(D.product_profitability(sold))] == [2, 3, 1]
    assert listed(D.category_revenue(sold)) == [("Litro", 20.0), ("Cono", 60.0)]


def test_week_and_year_ranges_match_the_labels_of_every_day(spark):
    days = spark.createDataFrame([(dt.datetime(2020, 12, 20, 23, 59, 59, 999999) + dt.timedelta(i),) for i in range(1500)],
                                 "ts timestamp_ntz")
    parts = calendar_parts(F.col("ts"))
    label = period_week(parts["year"], parts["week"])
    for period in ("2024-W01", "2021-W53", "2023-W52", "2022-W20", "2024-W53"):
        assert days.where(in_week(F.col("ts"), period) != (label == period)).count() == 0, period
    assert days.where(in_week(F.col("ts"), "2024-W01")).count() == 9
    assert days.where(in_week(F.col("ts"), "last week")).count() == 0
    assert days.where(in_year(F.col("ts"), 2024)).count() == days.where(F.year("ts") == 2024).count()
