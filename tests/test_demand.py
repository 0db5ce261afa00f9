"""Retention, demand drivers, back-tested forecasts and official labels, against plain calculations."""

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoopline import jobs
from scoopline.operators import forecast as M
from scoopline.operators.demand import DRIVERS, customer_retention, demand_drivers
from scoopline.operators.labels import standardized_customers
from scoopline.plans.refresh import standardize_customers
from scoopline.sources.files import read_mart
from scoopline.sources.tables import load_tables
from tests.tables import build


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_retention_equals_sets_of_customers(spark, data_root, name):
    t = load_tables(spark, f"{data_root}/{name}")
    sold = t.tickets.toPandas().drop_duplicates("ticket_id").dropna(subset=["ts", "customer_id"])
    sold["month"] = sold["ts"].dt.year * 12 + sold["ts"].dt.month - 1
    first = sold.groupby("customer_id")["month"].transform("min")
    want = {}
    for cohort in sorted(set(first)):
        own = sold[first == cohort]
        size = own["customer_id"].nunique()
        for month in range(cohort, sold["month"].max() + 1):
            now = own[own["month"] == month]
            active, revenue = now["customer_id"].nunique(), now["total"].dropna().sum()
            want[f"{cohort // 12}-{cohort % 12 + 1:02}", month - cohort] = (size, active, 100 * active / size, float(revenue))
    got = customer_retention(t.tickets).collect()
    assert len(got) == len(want)
    for r in got:
        size, active, share, revenue = want[r.cohort, r.month_offset]
        assert (r.cohort_size, r.active_customers) == (size, active)
        assert r.retention_pct == pytest.approx(share, abs=0.0051) and r.revenue == pytest.approx(revenue, abs=1e-6)
    monthly = {r.period: r.unique_customers for r in jobs.monthly_sales(spark, f"{data_root}/{name}").collect()}
    active = pd.Series(0, index=sorted(monthly))
    for r in got:
        year, month = map(int, r.cohort.split("-"))
        at = year * 12 + month - 1 + r.month_offset
        if r.active_customers:
            active[f"{at // 12}-{at % 12 + 1:02}"] += r.active_customers
    assert active.to_dict() == monthly


@pytest.mark.parametrize("most_rain", [None, 20])
def test_drivers_equal_a_least_norm_fit(spark, data_root, most_rain):
    t = load_tables(spark, f"{data_root}/sf0.01")
    weather = t.weather if most_rain is None else t.weather.withColumn(
        "precipitation", F.least("precipitation", F.lit(most_rain)).cast("decimal(5,2)"))
    days = t.tickets.toPandas().drop_duplicates("ticket_id").dropna(subset=["ts"])
    counts = days.groupby(days["ts"].dt.date).size().rename("n")
    d = weather.toPandas().dropna(subset=["temperature", "precipitation"]).set_index("date").join(counts, how="inner")
    when, rain = pd.to_datetime(pd.Series(d.index, index=d.index)), d["precipitation"].astype(float)
    angle = 2 * math.pi * when.dt.month / 12
    x = np.column_stack([np.maximum(d["temperature"].astype(float) - 20, 0), (rain > 10) & (rain <= 25), rain > 25,
                         d["holiday"].fillna("") != "", when.dt.weekday == 4, when.dt.weekday >= 5,
                         (when - when.min()).dt.days, np.sin(angle), np.cos(angle)]).astype(float)
    y = np.log(d["n"].to_numpy(dtype=float))
    beta = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    fitted = (x - x.mean(axis=0)) @ beta + y.mean()
    got = {r.term: r for r in demand_drivers(t.tickets, weather).collect()}
    assert set(got) == {"intercept", *DRIVERS}
    assert [got[d].coefficient for d in DRIVERS] == pytest.approx(beta.tolist(), rel=1e-7, abs=1e-10)
    assert got["intercept"].coefficient == pytest.approx(y.mean() - x.mean(axis=0) @ beta)
    assert got["intercept"].effect_pct is None and got["trend"].days is None
    assert got["rain"].r2 == pytest.approx(1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert [got[d].days for d in DRIVERS[:6]] == (x[:, :6] > 0).sum(axis=0).tolist()
    assert got["holiday"].effect_pct == pytest.approx(100 * (math.exp(beta[3]) - 1), rel=1e-6)
    assert (got["heavy_rain"].days == 0) == (most_rain is not None)


def test_drivers_without_days_and_on_equal_days(spark):
    assert demand_drivers(build(spark).tickets, build(spark).weather).count() == 0
    t = build(spark, tickets=[(i, f"2024-05-0{i + 1}T10:00:00", None, None, 5) for i in range(3)],
              weather=[] )
    weather = build(spark, weather=[("2024-05-01", 25, 0, None), ("2024-05-02", 21, 0, None)]).weather
    assert {(r.term, r.r2) for r in demand_drivers(t.tickets, weather).collect()} == {(d, None) for d in ["intercept", *DRIVERS]}


def test_backtest_forecasts_know_only_their_past(spark, data_root):
    monthly = jobs.monthly_sales(spark, f"{data_root}/sf0.01").checkpoint()
    rows = monthly.orderBy("year", "month").collect()
    by_period = {r.period: r for r in rows}
    got = M.forecast_backtest(monthly).collect()
    n = len(rows)
    assert {(r.origin, r.horizon) for r in got} == {(rows[i - 1].period, h) for i in range(24, n) for h in (1, 2, 3) if i + h <= n}
    for i in (24, n - 1):
        past = spark.createDataFrame(rows[:i], monthly.schema)
        want = {r.period: (r.total_sales, r.tickets) for r in M.forecast_sales(past).collect() if r.period in by_period}
        assert {r.period: (r.forecast_sales, r.forecast_tickets) for r in got if r.origin == rows[i - 1].period} == want
    for r in got:
        actual, before = by_period[r.period], by_period[f"{int(r.period[:4]) - 1}{r.period[4:]}"]
        assert (r.actual_sales, r.actual_tickets, r.last_year_sales) == (actual.total_sales, actual.tickets, before.total_sales)
        assert r.error_pct == pytest.approx(100 * abs(r.forecast_sales - r.actual_sales) / r.actual_sales)
    assert M.forecast_backtest(monthly.where("year < 2023")).count() == 0


def test_labels_match_whatever_their_case_accents_and_outer_blanks(spark, data_root, scratch):
    spelled = {"Cafetería": "Cafetería", unicodedata.normalize("NFD", "Cafetería"): "Cafetería", " CAFETERIA\t": "Cafetería",
               "restaurante ": "Restaurante", "Café tería": None, "Cafeterias": None, " ": None, None: None, "": None}
    t = build(spark, customers=[(i, "n", label, "vip", "ESPORADICO", 5, "limón", "x") for i, label in enumerate(spelled)])
    done = standardized_customers(t.customers)
    got = sorted(done.collect())
    assert [r.business_type for r in got] == list(spelled.values())
    assert [r.rejected for r in got] == ["business_type" if label in ("Café tería", "Cafeterias") else "" for label in spelled]
    assert {(r.segment, r.purchase_frequency, r.favorite_flavor) for r in got} == {("VIP", "Esporádico", "Limón")}
    assert sorted(standardized_customers(done).drop("rejected").collect()) == sorted(done.drop("rejected").collect())
    t.customers.write.parquet(f"{scratch}/in/customers.parquet")
    for name in ("products", "tickets", "ticket_lines", "shifts", "weather"):
        getattr(t, name).write.parquet(f"{scratch}/in/{name}.parquet")
    standardize_customers(spark, f"{scratch}/in", f"{scratch}/lake")
    aside = read_mart(spark, f"{scratch}/lake/quarantine/customer_labels")
    assert {(r.business_type, r.segment, r.rejected) for r in aside.collect()} == {
        ("Café tería", "vip", "business_type"), ("Cafeterias", "vip", "business_type")}
