"""Monthly sales forecast for one or many series, and the daily production plan.

A series is a run of monthly rows (year, month, total_sales, tickets) per value
of ``keys``; ``keys=()`` is the shop's single monthly series. Features and lags
are window functions per series; both least-squares fits and their in-sample
R^2 run in one ``applyInPandas`` call per series (a series has one row per
month, so every group is small); and the recursive forecast is an
``aggregate`` expression that carries the last twelve revenues through the
horizon. Nothing is collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from scoopline.functions.calendar import month_name, period_month
from scoopline.functions.money import money
from scoopline.functions.rounding import round_half_even
from scoopline.session import shared_dir
from scoopline.sources.tables import distinct_lines, distinct_tickets

FEATURES = ["t", "sin12", "cos12", "lag1", "lag12"]
MODELS = [("revenue", "total_sales"), ("tickets", "tickets")]
MODEL_PREFIXES = [("rev_", "total_sales"), ("tick_", "tickets")]
MIN_MONTHS = 13
HORIZON = 3
DEFAULT_UNITS_PER_TICKET = 2.0
SERIES = "_series"

FORECAST_COLUMNS = [
    "kind", "period", "year", "month", "month_name", "total_sales", "tickets", "avg_ticket",
    "days_in_month", "daily_sales", "daily_tickets", "r2_model",
]


def _season(month: Column, fn) -> Column:
    """sin or cos of 2*pi*month/12."""
    return fn(F.lit(2.0) * F.pi() * month / F.lit(12.0))


def _series_keys(df: DataFrame, keys) -> tuple[DataFrame, list[str]]:
    """The series key columns; a single series gets a constant key so the same plan serves both."""
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(SERIES, F.lit(0)), [SERIES]


def guarded(df: DataFrame, source: DataFrame, failing: Column, message: str) -> DataFrame:
    """Make ``df`` fail with ``message`` when the aggregate ``failing`` over ``source`` is true.

    The check is a global aggregate, which always has one row even over an
    empty input, unioned in as a branch that never yields a row. So it runs
    with the query, and fires even when ``df`` itself has no rows.
    """
    check = source.agg(F.when(failing, F.raise_error(F.lit(message))).otherwise(F.lit(0)).alias("_check"))
    never = check.where(F.col("_check") != 0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(never)


def forecast_features(monthly: DataFrame, keys=()) -> DataFrame:
    """Time index, yearly seasonality terms and revenue lags for each month of each series.

    Positions count rows, so a missing month shifts the lags; months must be
    contiguous for the lags to mean one and twelve months back.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("year", "month")
    return monthly.select(
        *keys, "year", "month",
        (F.row_number().over(w) - 1).cast("int").alias("t"),
        _season(F.col("month"), F.sin).alias("sin12"),
        _season(F.col("month"), F.cos).alias("cos12"),
        F.lag("total_sales", 1).over(w).cast("double").alias("lag1"),
        F.lag("total_sales", 12).over(w).cast("double").alias("lag12"),
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("tickets").cast("long").alias("tickets"),
    )


def _fit_series(keys: list[str]):
    """Per-series least squares for both models, with in-sample R^2, as one wide row."""
    names = [*keys]
    for prefix, _ in MODEL_PREFIXES:
        names += [f"{prefix}intercept", *[f"{prefix}coef_{f}" for f in FEATURES], f"{prefix}r2"]
    names.append("training_rows")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf.dropna(subset=["lag1", "lag12"])
        if not len(train):
            return pd.DataFrame([], columns=names)
        x = train[FEATURES].to_numpy(dtype=float)
        x_mean = x.mean(axis=0)
        row = [pdf[k].iloc[0] for k in keys]
        for _, target in MODEL_PREFIXES:
            y = train[target].to_numpy(dtype=float)
            y_mean = y.mean()
            # Centred least squares; lstsq gives the minimum-norm solution when columns are collinear.
            beta = np.linalg.lstsq(x - x_mean, y - y_mean, rcond=None)[0]
            intercept = float(y_mean - x_mean @ beta)
            residual = y - (intercept + x @ beta)
            constant = bool(np.all(y == y[0]))
            r2 = None if constant else float(1.0 - (residual @ residual) / float(((y - y_mean) ** 2).sum()))
            row += [intercept, *[float(b) for b in beta], r2]
        row.append(int(len(train)))
        return pd.DataFrame([row], columns=names)
    return fit


def fit_models(features: DataFrame, keys=(), min_months: int = MIN_MONTHS) -> DataFrame:
    """Both models of every long-enough series in one wide row per series.

    Columns: the keys, then ``rev_`` and ``tick_`` intercept, five coefficients
    and R^2, then training_rows. One pandas call per series fits both models.
    The single series (no keys) fails the query with fewer than ``min_months``
    months; keyed series that short are skipped.
    """
    single = not list(keys)
    df, ks = _series_keys(features, keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*ks))
    long_enough = df.withColumn("_months", n).where(F.col("_months") >= min_months).drop("_months")
    types = {f.name: f.dataType for f in long_enough.schema.fields}
    fields = [StructField(k, types[k]) for k in ks]
    for prefix, _ in MODEL_PREFIXES:
        fields += [StructField(f"{prefix}intercept", DoubleType())]
        fields += [StructField(f"{prefix}coef_{f}", DoubleType()) for f in FEATURES]
        fields += [StructField(f"{prefix}r2", DoubleType())]
    fields.append(StructField("training_rows", LongType()))
    fitted = long_enough.groupBy(*ks).applyInPandas(_fit_series(ks), schema=StructType(fields))
    if single:
        fitted = require_history(fitted.drop(SERIES), features, min_months)
    return fitted


def require_history(df: DataFrame, features: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Fail ``df`` when the single monthly series is shorter than ``min_months``."""
    return guarded(df, features, F.count(F.lit(1)) < min_months,
                   f"the monthly history needs at least {min_months} months")


def _long(wide: DataFrame, keys, columns) -> DataFrame:
    """One row per model from the wide fit: ``columns`` maps output names to suffixes."""
    models = F.array(*[
        F.struct(F.lit(name).alias("model"), *[F.col(f"{prefix}{suffix}").alias(out) for out, suffix in columns])
        for (name, _), (prefix, _) in zip(MODELS, MODEL_PREFIXES)
    ])
    return wide.select(*keys, F.inline(models), "training_rows")


def fit_sales_models(features: DataFrame, keys=(), min_months: int = MIN_MONTHS) -> DataFrame:
    """Intercept and coefficients of the revenue and ticket models, one row per series and model.

    Both models are least squares with an intercept on the same five features,
    over the rows having both lags.
    """
    cols = [("intercept", "intercept"), *[(f"coef_{f}", f"coef_{f}") for f in FEATURES]]
    return _long(fit_models(features, keys, min_months), list(keys), cols)


def model_scores(features: DataFrame, keys=(), min_months: int = MIN_MONTHS) -> DataFrame:
    """In-sample R^2 = 1 - SSE/SST of each model over its training rows; null when SST is 0."""
    return _long(fit_models(features, keys, min_months), list(keys), [("r2", "r2")])


def _prediction(prefix: str, t: Column, month: Column, lag1: Column, lag12: Column) -> Column:
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")
    return (c("intercept") + c("coef_t") * t + c("coef_sin12") * _season(month, F.sin)
            + c("coef_cos12") * _season(month, F.cos) + c("coef_lag1") * lag1 + c("coef_lag12") * lag12)


def forecast_from_models(features: DataFrame, models: DataFrame, keys=(), horizon: int = HORIZON) -> DataFrame:
    """Recursive forecast ``horizon`` months past each series' last month, from the wide fit.

    Each clamped, unrounded revenue prediction becomes the next month's lag1,
    and lag12 reads twelve positions back in the extended series. Revenue is
    max(0, prediction); tickets are max(0, prediction truncated toward zero)
    and do not feed back.
    """
    single = not list(keys)
    f, ks = _series_keys(features, keys)
    m = models.withColumn(SERIES, F.lit(0)) if single else models
    recent = f.withColumn("_back", F.row_number().over(Window.partitionBy(*ks).orderBy(F.col("t").desc())))
    history = recent.where(F.col("_back") <= 12).groupBy(*ks).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("t", "total_sales"))), lambda x: x["total_sales"]).alias("_hist"),
        F.max("t").alias("_last_t"),
        F.max_by(F.make_date("year", "month", F.lit(1)), "t").alias("_last_month"),
    ).where(F.size("_hist") == 12)
    joined = history.join(m, ks, "inner")

    pred_type = "array<struct<i:int,revenue:double,tickets:bigint>>"
    start = F.struct(F.col("_hist").alias("hist"), F.array().cast(pred_type).alias("preds"))

    def step(acc: Column, i: Column) -> Column:
        t = F.col("_last_t") + i
        month = F.month(F.add_months(F.col("_last_month"), i))
        lag1 = F.element_at(acc["hist"], -1)
        lag12 = F.element_at(acc["hist"], 1)
        revenue = F.greatest(F.lit(0.0), _prediction("rev_", t, month, lag1, lag12))
        tickets = F.greatest(F.lit(0).cast("long"), _prediction("tick_", t, month, lag1, lag12).cast("long"))
        hist = F.concat(F.slice(acc["hist"], 2, 11), F.array(revenue))
        preds = F.concat(acc["preds"], F.array(F.struct(i.cast("int").alias("i"), revenue.alias("revenue"),
                                                        tickets.alias("tickets"))))
        return F.struct(hist.alias("hist"), preds.alias("preds"))

    steps = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)
    rolled = joined.select(*ks, "_last_month", F.col("rev_r2").alias("_r2"), F.inline(steps["preds"]))
    month_start = F.add_months(F.col("_last_month"), F.col("i"))
    days = F.day(F.last_day(month_start))
    out_keys = [] if single else ks
    return rolled.select(
        *out_keys,
        F.lit("mensual").alias("kind"),
        period_month(F.year(month_start), F.month(month_start)).alias("period"),
        F.year(month_start).alias("year"),
        F.month(month_start).alias("month"),
        month_name(F.month(month_start)).alias("month_name"),
        round_half_even(F.col("revenue"), 2).alias("total_sales"),
        F.col("tickets"),
        F.when(F.col("tickets") > 0, round_half_even(F.col("revenue") / F.col("tickets"), 2)).otherwise(F.lit(0.0)).alias("avg_ticket"),
        days.cast("int").alias("days_in_month"),
        round_half_even(F.col("revenue") / days, 2).alias("daily_sales"),
        round_half_even(F.col("tickets") / days, 1).alias("daily_tickets"),
        round_half_even(F.col("_r2"), 4).alias("r2_model"),
    )


def materialized_features(monthly: DataFrame, keys=()) -> DataFrame:
    """Features of the monthly series, checkpointed to the shared folder.

    The series has one row per month and key, so the checkpoint is small; the
    fit, the history and the length check then read it instead of re-running
    the aggregation of all tickets three times.
    """
    shared_dir(monthly.sparkSession)
    return forecast_features(monthly, keys).checkpoint()


def forecast_sales(monthly: DataFrame, keys=(), horizon: int = HORIZON, min_months: int = MIN_MONTHS) -> DataFrame:
    """Features, fits, scores and the recursive forecast.

    The features are checkpointed first (see :func:`materialized_features`),
    so this call runs the monthly aggregation once, eagerly.
    """
    features = materialized_features(monthly, keys)
    out = forecast_from_models(features, fit_models(features, keys, min_months), keys, horizon)
    return require_history(out, features, min_months) if not list(keys) else out


BACKTEST_MONTHS = 24


def forecast_backtest(monthly: DataFrame, least_history: int = BACKTEST_MONTHS, horizon: int = HORIZON) -> DataFrame:
    """Forecasts made from every earlier month of the series, next to what came and to last year's month.

    Every origin is a series of its own that ends there, so all are fitted in one
    job, each on its own past only. The monthly rows are checkpointed; they are few,
    and so are their repetitions.
    """
    shared_dir(monthly.sparkSession)
    monthly = monthly.select("year", "month", "period", "total_sales", "tickets").checkpoint()
    in_order = monthly.select("*", F.row_number().over(Window.orderBy("year", "month")).alias("_n"),
                              F.count(F.lit(1)).over(Window.partitionBy()).alias("_months"))
    first = F.greatest("_n", F.lit(least_history))
    histories = in_order.where(first < F.col("_months")).withColumn("_origin", F.explode(F.sequence(first, F.col("_months").cast("int") - 1)))
    origins = in_order.select(F.col("_n").alias("_origin"), F.col("period").alias("origin"), (F.col("year") * 12 + F.col("month")).alias("_last"))
    forecast = forecast_sales(histories.select("_origin", "year", "month", "total_sales", "tickets"), ["_origin"], horizon)
    actual = monthly.select("year", "month", F.col("total_sales").alias("actual_sales"), F.col("tickets").alias("actual_tickets"))
    last_year = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("total_sales").alias("last_year_sales"))

    def error(sales: str) -> Column:
        return F.when(F.col("actual_sales") != 0, 100 * F.abs(F.col(sales) - F.col("actual_sales")) / F.col("actual_sales"))

    return forecast.join(origins, "_origin").join(actual, ["year", "month"]).join(last_year, ["year", "month"], "left").select(
        "origin", (F.col("year") * 12 + F.col("month") - F.col("_last")).cast("int").alias("horizon"), "period",
        F.col("total_sales").alias("forecast_sales"), F.col("tickets").alias("forecast_tickets"), "actual_sales", "actual_tickets",
        "last_year_sales", error("total_sales").alias("error_pct"), error("last_year_sales").alias("last_year_error_pct"))


def production_plan(performance: DataFrame, forecast: DataFrame, summary: DataFrame,
                    default_units_per_ticket: float = DEFAULT_UNITS_PER_TICKET) -> DataFrame:
    """Suggested daily units per product for the first forecast month.

    mix = units / all units; suggested = mix x (daily tickets x units per
    ticket), where both factors are already rounded. The first forecast month
    and the units per ticket are scalar subqueries. Fails when no product has
    sales or the forecast fails.
    """
    first = forecast.select(F.min_by(F.struct("period", "daily_tickets"), F.struct("year", "month")).alias("_f")).scalar()
    units_per_ticket = summary.select(F.coalesce(F.max("avg_units"), F.lit(default_units_per_ticket))).scalar()
    mix = F.col("units") / F.sum("units").over(Window.partitionBy()).cast("double")
    with_factors = performance.withColumns({"_mix": mix, "_first": first, "_upt": units_per_ticket.cast("double")})
    daily_tickets = F.col("_first.daily_tickets").cast("double")
    plan = with_factors.select(
        "product_id",
        F.col("_first.period").alias("period"),
        "flavor", "category", "sales_rank",
        round_half_even(F.col("_mix") * 100.0, 2).alias("mix_pct"),
        round_half_even(F.col("_mix") * (daily_tickets * F.col("_upt")), 1).alias("suggested_daily_units"),
        F.struct(daily_tickets.alias("daily_tickets"), F.col("_upt").alias("units_per_ticket")).alias("basis"),
    )
    return guarded(plan, performance, F.count(F.lit(1)) == 0, "the production plan needs at least one sold product")


def top_production(plan: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most suggested daily units; ties keep sales-rank order."""
    w = Window.orderBy(F.col("suggested_daily_units").desc_nulls_last(), F.col("sales_rank").asc())
    return plan.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k).select(
        F.col("position").cast("int").alias("position"), "product_id", "flavor", "category",
        "suggested_daily_units", "mix_pct")


def product_monthly_sales(lines: DataFrame, tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly series per catalogued product: line revenue and distinct tickets by the ticket's month.

    Only lines whose ticket exists with a timestamp count. Lines are reduced per
    (product, month, ticket) before the per-month aggregate.
    """
    known = catalog.where(F.col("flavor").isNotNull() & F.col("category").isNotNull()).select("product_id")
    t = distinct_tickets(tickets, ["ticket_id", "ts"]).where(F.col("ts").isNotNull()).select(
        "ticket_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
    value = F.coalesce(money("unit_price") * F.col("quantity"), F.lit(0))
    per_ticket = (
        distinct_lines(lines, ["quantity", "unit_price"]).join(F.broadcast(known), "product_id", "left_semi")
        .join(t, "ticket_id", "inner")
        .groupBy("product_id", "year", "month", "ticket_id").agg(F.sum(value).alias("_v"))
    )
    return per_ticket.groupBy("product_id", "year", "month").agg(
        round_half_even(F.sum("_v").cast("double"), 2).alias("total_sales"),
        F.count(F.lit(1)).cast("long").alias("tickets"),
    )
