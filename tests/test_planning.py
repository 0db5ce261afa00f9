"""Plans made from the forecast, against plain calculations. All figures are made up for the tests."""

import datetime as dt
import math

import pytest

from scoopline.operators import planning as G
from scoopline.operators import sales as S
from scoopline.operators import silver as V
from scoopline.operators.forecast import forecast_sales
from tests.tables import build

MONTHS = [(2025, 1, 3100.0, 310), (2025, 2, 2800.0, 140), (2025, 3, 0.0, 0)]
# Two Mondays, one Tuesday and one Sunday; one ticket is sent twice, one has no total and one no time.
TICKETS = [(1, "2024-12-02T09:00:00", 1, "QR", "10"), (1, "2024-12-02T09:00:00", 1, "QR", "10"),
           (2, "2024-12-02T15:00:00", None, "QR", "30"), (3, "2024-12-09T09:30:00", 1, "QR", None),
           (4, "2024-12-03T21:00:00", 1, "QR", "25"), (5, "2024-12-08T05:00:00", 1, "QR", "5"), (6, None, 1, "QR", "99")]
SALES_LEVELS = {0: 20.0, 1: 25.0, 6: 5.0}
TICKET_LEVELS = {(0, 9): 1.0, (0, 15): 0.5, (1, 21): 1.0, (6, 5): 1.0}


@pytest.fixture(scope="module")
def forecast(spark):
    return spark.createDataFrame(MONTHS, "year int, month int, total_sales double, tickets long")


def per_hour(t):
    return S.hour_sums(V.ticket_calendar(t.tickets))


def days_of(year, month):
    first = dt.date(year, month, 1)
    return [d for d in (first + dt.timedelta(i) for i in range(31)) if d.month == month]


def test_weeks_share_out_the_months_by_weekday(spark, forecast):
    want = {}
    for year, month, sales, _ in MONTHS:
        days = days_of(year, month)
        whole = sum(SALES_LEVELS.get(d.weekday(), 0) for d in days)
        for d in days:
            key = (d.year, d.isocalendar().week)
            n, s = want.get(key, (0, 0.0))
            want[key] = (n + 1, s + sales * SALES_LEVELS.get(d.weekday(), 0) / whole)
    rows = G.weekly_sales_forecast(forecast, per_hour(build(spark, tickets=TICKETS))).collect()
    assert {(r.year, r.week): (r.days, round(r.total_sales, 6)) for r in rows} == {k: (n, round(s, 6)) for k, (n, s) in want.items()}
    assert sum(r.total_sales for r in rows) == pytest.approx(5900) and sum(r.tickets for r in rows) == pytest.approx(450)
    assert min(r.period for r in rows) == "2025-W01"


def test_days_share_equally_without_levels(spark, forecast):
    rows = G.weekly_sales_forecast(forecast, per_hour(build(spark))).collect()
    assert {r.week: round(r.tickets, 6) for r in rows if r.week in (1, 2)} == {1: 50.0, 2: 70.0}


def test_staff_follows_expected_tickets_and_usual_workload(spark, forecast):
    shifts = [("2024-12-02", "Matutino", 2, None, "50"), ("2024-12-09", "Matutino", 0, None, "70"),
              ("2024-12-02", "Vespertino", 4, None, None), ("2024-12-03", "Extra", 1, None, "10")]
    t = build(spark, tickets=TICKETS, shifts=shifts)
    rows = {(r.date, r.shift): r for r in G.staffing_plan(forecast, per_hour(t), t.shifts).collect()}
    days = days_of(2025, 1)
    whole = sum(level for d in days for (weekday, _), level in TICKET_LEVELS.items() if weekday == d.weekday())
    assert len(rows) == 3 * len(days)
    for (date, shift), row in rows.items():
        start, end = {"Matutino": (8, 14), "Vespertino": (14, 20), "Nocturno": (20, 24)}[shift]
        expected = 310 * sum(v for (w, h), v in TICKET_LEVELS.items() if w == date.weekday() and start <= h < end) / whole
        workload = {"Matutino": 1 / 2, "Vespertino": 1 / 4}.get(shift)
        employees = max(2, math.ceil(expected / workload)) if workload else 2
        assert row.expected_tickets == pytest.approx(expected)
        assert row.employees == employees
        assert row.labor_cost == (employees * 6 * 60.0 if shift == "Matutino" else None)


def test_plans_fail_with_the_forecast(spark):
    t = build(spark, tickets=TICKETS)
    short = forecast_sales(S.monthly_sales(V.ticket_calendar(t.tickets)))
    for plan in (G.weekly_sales_forecast(short, per_hour(t)), G.staffing_plan(short, per_hour(t), t.shifts)):
        with pytest.raises(Exception, match="monthly history"):
            plan.collect()


def test_ingredients_are_named_once_whatever_their_spelling(spark):
    texts = ["Leche, AZÚCAR ,  pulpa  de mango , leche. Puede contener nuez, soya.", "azúcar,,azucar,Cacao 3.5 %.",
             " . trazas", None, "leche"]
    t = build(spark, products=[(i + 1, "Premium", 1, 2, text) for i, text in enumerate(texts)])
    plan = spark.createDataFrame([(1, "2024-02", 1.5), (2, "2024-02", 2.0), (3, "2024-02", 0.3), (4, "2024-02", 0.4)],
                                 "product_id long, period string, suggested_daily_units double")
    got = {r.ingredient: (r.products, r.daily_units, r.month_units) for r in G.ingredient_requirements(plan, t.products).collect()}
    assert got == {"leche": (1, 1.5, 43.5), "azúcar": (2, 3.5, 101.5), "pulpa de mango": (1, 1.5, 43.5),
                   "azucar": (1, 2.0, 58.0), "cacao 3.5 %": (1, 2.0, 58.0), None: (2, 0.7, 20.3)}
