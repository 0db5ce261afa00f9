"""Forecast: fits against NumPy, the recursion against a plain loop, and the history guards."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoopline import jobs
from scoopline.operators import dashboard as D
from scoopline.operators import forecast as M

FEATURES = ["t", "sin12", "cos12", "lag1", "lag12"]


def monthly_frame(spark, values, tickets=None, start=(2021, 1), key=None):
    rows = []
    y, m = start
    for i, v in enumerate(values):
        tk = tickets[i] if tickets is not None else int(100 + i)
        rows.append(((key,) if key is not None else ()) + (y, m, float(v), tk))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    cols = (["series"] if key is not None else []) + ["year", "month", "total_sales", "tickets"]
    return spark.createDataFrame(rows, cols).withColumn("year", F.col("year").cast("int")).withColumn(
        "month", F.col("month").cast("int"))


def numpy_fit(values, tickets, months):
    n = len(values)
    t = np.arange(n)
    sin = np.sin(2 * np.pi * np.array(months) / 12)
    cos = np.cos(2 * np.pi * np.array(months) / 12)
    rows = range(12, n)
    x = np.array([[t[i], sin[i], cos[i], values[i - 1], values[i - 12]] for i in rows], dtype=float)
    out = {}
    for name, target in (("revenue", np.array(values, float)), ("tickets", np.array(tickets, float))):
        y = target[12:]
        a = np.hstack([np.ones((len(y), 1)), x])
        beta = np.linalg.lstsq(a, y, rcond=None)[0]
        resid = y - a @ beta
        sst = ((y - y.mean()) ** 2).sum()
        out[name] = (beta, 1 - (resid ** 2).sum() / sst if sst else None)
    return out


def generated(n=40):
    values = [1000.0 + 30 * (i % 12) for i in range(12)]
    months = [(i % 12) + 1 for i in range(n)]
    for i in range(12, n):
        m = months[i]
        values.append(800 + 5 * i + 100 * math.sin(2 * math.pi * m / 12) + 50 * math.cos(2 * math.pi * m / 12)
                      + 0.3 * values[i - 1] + 0.2 * values[i - 12])
    return values, months


def test_recovers_known_coefficients(spark):
    values, months = generated()
    df = monthly_frame(spark, values)
    fit = {r.model: r for r in M.fit_sales_models(M.forecast_features(df)).collect()}
    rev = fit["revenue"]
    got = [rev.intercept, rev.coef_t, rev.coef_sin12, rev.coef_cos12, rev.coef_lag1, rev.coef_lag12]
    assert np.allclose(got, [800, 5, 100, 50, 0.3, 0.2], rtol=1e-6, atol=1e-5)
    assert rev.training_rows == len(values) - 12


def test_fit_and_scores_match_numpy_on_shop_data(spark, sf001):
    monthly = sorted(jobs.monthly_sales(spark, sf001).collect(), key=lambda r: (r.year, r.month))
    values = [r.total_sales for r in monthly]
    tickets = [r.tickets for r in monthly]
    want = numpy_fit(values, tickets, [r.month for r in monthly])
    fit = {r.model: r for r in jobs.sales_model_fit(spark, sf001).collect()}
    scores = {r.model: r.r2 for r in jobs.model_scores(spark, sf001).collect()}
    for model in ("revenue", "tickets"):
        r = fit[model]
        got = np.array([r.intercept, r.coef_t, r.coef_sin12, r.coef_cos12, r.coef_lag1, r.coef_lag12])
        beta, r2 = want[model]
        pred_got = np.array([1, 50, 0.5, 0.5, values[-1], values[-12]]) @ got
        pred_want = np.array([1, 50, 0.5, 0.5, values[-1], values[-12]]) @ beta
        assert pred_got == pytest.approx(pred_want, rel=1e-6)
        assert scores[model] == pytest.approx(r2, rel=1e-9, abs=1e-9)


def loop_forecast(values, months, last_year, last_month, coefs, horizon=3):
    hist = list(values)
    out = []
    for i in range(1, horizon + 1):
        m = (last_month + i - 1) % 12 + 1
        y = last_year + (last_month + i - 1) // 12
        x = np.array([1, len(values) - 1 + i, math.sin(2 * math.pi * m / 12), math.cos(2 * math.pi * m / 12),
                      hist[-1], hist[-12]])
        rev = max(0.0, float(x @ coefs["revenue"]))
        tk = max(0, int(x @ coefs["tickets"]))
        hist.append(rev)
        out.append((y, m, rev, tk))
    return out


def test_recursive_forecast_matches_a_plain_loop(spark, sf001):
    monthly = sorted(jobs.monthly_sales(spark, sf001).collect(), key=lambda r: (r.year, r.month))
    fit = {r.model: np.array([r.intercept, r.coef_t, r.coef_sin12, r.coef_cos12, r.coef_lag1, r.coef_lag12])
           for r in jobs.sales_model_fit(spark, sf001).collect()}
    want = loop_forecast([r.total_sales for r in monthly], [r.month for r in monthly],
                         monthly[-1].year, monthly[-1].month, fit)
    got = sorted(jobs.monthly_sales_forecast(spark, sf001).collect(), key=lambda r: (r.year, r.month))
    assert [(r.year, r.month) for r in got] == [(y, m) for y, m, _, _ in want]
    for r, (y, m, rev, tk) in zip(got, want):
        assert r.total_sales == pytest.approx(rev, abs=0.011)
        assert abs(r.tickets - tk) <= 1
        assert r.days_in_month in (28, 29, 30, 31)
        assert r.kind == "mensual" and r.period == f"{y}-{m:02d}"


@pytest.mark.parametrize("months", [11, 12])
def test_short_history_fails(spark, months):
    df = monthly_frame(spark, [100.0 + i for i in range(months)])
    with pytest.raises(Exception, match="at least 13 months"):
        M.forecast_sales(df).collect()


def test_thirteen_months_give_a_constant_forecast(spark):
    values = [100.0 + 7 * i for i in range(13)]
    fit = M.fit_sales_models(M.forecast_features(monthly_frame(spark, values))).collect()
    assert all(r.training_rows == 1 for r in fit)
    out = M.forecast_sales(monthly_frame(spark, values)).collect()
    assert {r.total_sales for r in out} == {values[-1]}


def test_eighteen_months_give_six_training_rows(spark):
    fit = M.fit_sales_models(M.forecast_features(monthly_frame(spark, [100.0 + i * i for i in range(18)]))).collect()
    assert {r.training_rows for r in fit} == {6}


def test_falling_series_clamps_at_zero_and_feeds_zero_back(spark):
    values = [2000.0 - 100 * i for i in range(20)]
    df = monthly_frame(spark, values, tickets=[max(0, 200 - 10 * i) for i in range(20)])
    out = sorted(M.forecast_sales(df).collect(), key=lambda r: (r.year, r.month))
    assert out[0].total_sales == 0.0
    assert all(r.total_sales >= 0 and r.tickets >= 0 for r in out)
    assert out[0].avg_ticket == 0.0 or out[0].tickets > 0


def test_forecast_card_orders_across_the_year_end(spark):
    values, _ = generated(34)
    df = monthly_frame(spark, values, start=(2021, 1))
    card = D.forecast_card(M.forecast_sales(df)).collect()
    assert [r.month_name for r in card] == ["Noviembre", "Diciembre", "Enero"]


def test_keyed_series_match_running_each_alone(spark):
    a, _ = generated(30)
    b = [v * 1.5 + 10 for v in a]
    short = [100.0] * 8
    keyed = (monthly_frame(spark, a, key="a").unionByName(monthly_frame(spark, b, key="b"))
             .unionByName(monthly_frame(spark, short, key="c")))
    got = {(r.series, r.period): r.total_sales for r in M.forecast_sales(keyed, keys=["series"]).collect()}
    assert {k[0] for k in got} == {"a", "b"}
    for key, values in (("a", a), ("b", b)):
        alone = {r.period: r.total_sales for r in M.forecast_sales(monthly_frame(spark, values)).collect()}
        assert {p: v for (s, p), v in got.items() if s == key} == pytest.approx(alone)


def test_production_plan_defaults_and_failure(spark):
    values, _ = generated(30)
    forecast = M.forecast_sales(monthly_frame(spark, values))
    perf = spark.createDataFrame([(1, "Vainilla", "Premium", 1, 30), (2, "Vainilla", "Artesanal", 2, 10)],
                                 "product_id long, flavor string, category string, sales_rank int, units long")
    summary = spark.createDataFrame([], "avg_units double")
    plan = {r.product_id: r for r in M.production_plan(perf, forecast, summary).collect()}
    assert plan[1].basis.units_per_ticket == 2.0
    assert plan[1].mix_pct == 75.0 and plan[2].mix_pct == 25.0
    daily = plan[1].basis.daily_tickets
    assert plan[1].suggested_daily_units == pytest.approx(round(0.75 * daily * 2.0, 1))
    with pytest.raises(Exception, match="at least one sold product"):
        M.production_plan(perf.limit(0), forecast, summary).collect()
    top = M.top_production(M.production_plan(perf, forecast, summary)).collect()
    assert [r.position for r in top] == [1, 2] and top[0].product_id == 1
