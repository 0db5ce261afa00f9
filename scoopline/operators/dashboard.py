"""Dashboard cards: small parameterised queries over the silver tables and marts.

Each card takes the DataFrame it reads and optional filter values, which are
bound as literals so the filters reach the scan of a stored mart. Grouped cards
keep null keys as their own group; single-value cards return no row when no
input row matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.functions.money import money_sum
from scoopline.functions.rounding import round_half_even

DEFAULT_WEEK = "2024-W19"


def exact_sum(col: str, scale: int = 2) -> F.Column:
    """Order-independent sum of values with at most ``scale`` decimals, as a double."""
    return F.sum(F.col(col).cast(f"decimal(30,{scale})")).cast("double")


def _when_matched(df: DataFrame, value: F.Column, name: str) -> DataFrame:
    """One-row aggregate that disappears when no row was aggregated."""
    return df.agg(value.alias(name), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).drop("_n")


def week_revenue(weekly: DataFrame, period: str = DEFAULT_WEEK) -> DataFrame:
    """Revenue of one week."""
    return _when_matched(weekly.where(F.col("period") == F.lit(period)), exact_sum("total_sales"), "revenue")


def week_avg_ticket(weekly: DataFrame, period: str = DEFAULT_WEEK) -> DataFrame:
    """Average ticket of one week: revenue over tickets."""
    w = weekly.where(F.col("period") == F.lit(period))
    value = round_half_even(F.try_divide(exact_sum("total_sales"), F.sum("tickets").cast("double")), 2)
    return _when_matched(w, value, "avg_ticket")


def week_tickets(weekly: DataFrame, period: str = DEFAULT_WEEK) -> DataFrame:
    """Tickets of one week."""
    return _when_matched(weekly.where(F.col("period") == F.lit(period)), F.sum("tickets").cast("long"), "tickets")


def customer_count(profiles: DataFrame) -> DataFrame:
    """Number of customers in the profile table."""
    return _when_matched(profiles, F.count(F.lit(1)).cast("long"), "customers")


def _maybe(df: DataFrame, column: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(column) == F.lit(value))


def segment_revenue(segments: DataFrame, segment: str | None = None) -> DataFrame:
    """Revenue per segment, largest first."""
    return _maybe(segments, "segment", segment).select("segment", "total_revenue").orderBy(F.col("total_revenue").desc())


def spend_by_business_type(profiles: DataFrame, segment: str | None = None) -> DataFrame:
    """Total customer spend per business type as stored, optionally within one segment."""
    return (_maybe(profiles, "segment", segment).groupBy("business_type")
            .agg(exact_sum("summary.total_spent").alias("total_spent")).orderBy(F.col("business_type").asc()))


def customers_by_segment(profiles: DataFrame, segment: str | None = None) -> DataFrame:
    """Customers per segment as stored, most first."""
    return (_maybe(profiles, "segment", segment).groupBy("segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers")).orderBy(F.col("customers").desc()))


def wholesale_best_sellers(wholesale: DataFrame) -> DataFrame:
    """Wholesale units and revenue per product, most units first."""
    return wholesale.select("flavor", "category", "units", "revenue").orderBy(F.col("units").desc())


def segment_basket(composition: DataFrame) -> DataFrame:
    """Mean ticket, lines and units per basket for each segment."""
    return composition.where(F.col("kind") == "por_segmento").select("segment", "avg_ticket", "avg_lines", "avg_units")


def category_revenue(performance: DataFrame) -> DataFrame:
    """Product revenue per category; smallest first."""
    return (performance.groupBy("category").agg(exact_sum("revenue").alias("revenue"))
            .orderBy(F.col("revenue").asc(), F.col("category").asc()))


def monthly_tickets(monthly: DataFrame, year: int | None = None) -> DataFrame:
    """Tickets per month, optionally for one year; the year as text."""
    return (_maybe(monthly, "year", year)
            .select("month", F.col("year").cast("string").alias("year_text"), "tickets").orderBy("month"))


def shift_workload(staffing: DataFrame, shift: str | None = None) -> DataFrame:
    """Mean tickets, staff and tickets per employee by shift, busiest first."""
    return (_maybe(staffing, "shift", shift).groupBy("shift").agg(
        round_half_even(F.avg("avg_tickets_shift"), 1).alias("avg_tickets"),
        round_half_even(F.avg("employees"), 1).alias("avg_employees"),
        round_half_even(F.avg("tickets_per_employee"), 1).alias("avg_tickets_per_employee"),
    ).orderBy(F.col("avg_tickets").desc()))


def monthly_revenue(monthly: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue per (month, year), optionally for one year."""
    return (_maybe(monthly, "year", year).groupBy("month", "year").agg(exact_sum("total_sales").alias("total_sales"))
            .orderBy("month", "year"))


def avg_tickets_by_hour(traffic: DataFrame) -> DataFrame:
    """Unweighted mean over weekdays of the tickets per selling day, per hour."""
    return traffic.groupBy("hour").agg(round_half_even(F.avg("avg_tickets"), 1).alias("avg_tickets")).orderBy("hour")


def shift_headcount(staffing: DataFrame, shift: str | None = None) -> DataFrame:
    """Mean staff per shift."""
    return (_maybe(staffing, "shift", shift).groupBy("shift")
            .agg(round_half_even(F.avg("employees"), 1).alias("avg_employees")).orderBy("shift"))


def wholesale_avg_quantity(wholesale: DataFrame) -> DataFrame:
    """Mean wholesale quantity per line and wholesale tickets per product."""
    return wholesale.select("product_id", "flavor", "avg_quantity", "tickets").orderBy(F.col("avg_quantity").desc())


def wholesale_margin(wholesale: DataFrame) -> DataFrame:
    """Wholesale gross margin and revenue per product, highest margin first."""
    return wholesale.select("flavor", "category", "gross_margin", "revenue").orderBy(F.col("gross_margin").desc())


def payment_by_weekday(enriched: DataFrame) -> DataFrame:
    """Revenue and tickets per (payment method, weekday) over every enriched ticket."""
    return (enriched.groupBy("payment_method", "weekday").agg(
        F.coalesce(round_half_even(money_sum("total").cast("double"), 2), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("tickets"),
    ).orderBy("payment_method", "weekday"))


def product_profitability(performance: DataFrame) -> DataFrame:
    """Margin ratio per sold product, most profitable first."""
    return performance.select("product_id", "flavor", "margin_ratio").orderBy(F.col("margin_ratio").desc())


def flavor_profitability(catalog: DataFrame) -> DataFrame:
    """Mean catalog margin ratio per flavor."""
    return (catalog.groupBy("flavor").agg(round_half_even(F.avg("margin_ratio"), 2).alias("avg_margin_ratio"))
            .orderBy(F.col("avg_margin_ratio").desc()))


def category_margin(catalog: DataFrame) -> DataFrame:
    """Mean catalog unit margin and margin ratio per category."""
    return (catalog.groupBy("category").agg(
        round_half_even(F.avg("margin"), 2).alias("avg_margin"),
        round_half_even(F.avg("margin_ratio"), 2).alias("avg_margin_ratio"),
    ).orderBy(F.col("avg_margin").desc()))


def popular_products(performance: DataFrame) -> DataFrame:
    """Units and revenue per sold product, most units first."""
    return performance.select("product_id", "flavor", "units", "revenue").orderBy(F.col("units").desc())


def basket_summary_card(composition: DataFrame) -> DataFrame:
    """The global basket summary row in the composition mart's shape."""
    return composition.where(F.col("kind") == "resumen_global")


def basket_distribution_card(composition: DataFrame) -> DataFrame:
    """The distribution rows by line count in the composition mart's shape."""
    return composition.where(F.col("kind") == "distribucion_lineas").orderBy("lines")


def payment_transactions(mix: DataFrame) -> DataFrame:
    """Transactions per payment method, most used first."""
    return mix.select("payment_method", "transactions").orderBy(F.col("transactions").desc())


def payment_fees(mix: DataFrame) -> DataFrame:
    """Fee rate, fee cost, transactions and amount per method, costliest first."""
    return (mix.select("payment_method", "fee_rate", "fee_cost", "transactions", "amount")
            .orderBy(F.col("fee_cost").desc()))


def forecast_card(forecast: DataFrame) -> DataFrame:
    """Forecast months in calendar order with revenue, tickets, daily revenue and fit."""
    return forecast.orderBy("year", "month").select("month_name", "total_sales", "tickets", "daily_sales", "r2_model")


def production_card(plan: DataFrame) -> DataFrame:
    """The full production plan."""
    return plan.select("period", "flavor", "category", "sales_rank", "mix_pct", "suggested_daily_units")


def peak_forecast_tickets(forecast: DataFrame) -> DataFrame:
    """Largest forecast monthly ticket count."""
    return _when_matched(forecast, F.max("tickets").cast("long"), "max_tickets")


def next_month_revenue(forecast: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Forecast revenue of one forecast month, by default the first. A year or month given alone chooses all that match."""
    if year is None and month is None:
        first = forecast.select(F.min(F.struct("year", "month")).alias("_f")).scalar()
        chosen = forecast.where((F.col("year") == first.getField("year")) & (F.col("month") == first.getField("month")))
    else:
        chosen = _maybe(_maybe(forecast, "year", year), "month", month)
    return chosen.select("month_name", "total_sales")


def production_today(plan: DataFrame) -> DataFrame:
    """Suggested units per product in sales-rank order."""
    return plan.select("flavor", "category", "suggested_daily_units", "mix_pct", "period", "sales_rank").orderBy("sales_rank")


def production_by_flavor(plan: DataFrame) -> DataFrame:
    """Suggested daily units summed per flavor, most first."""
    return (plan.groupBy("flavor").agg(exact_sum("suggested_daily_units", 1).alias("suggested_daily_units"))
            .orderBy(F.col("suggested_daily_units").desc()))
