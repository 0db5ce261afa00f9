"""Plans made from the forecast: sales per week, staff per shift, and ingredients to buy."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scoopline.functions.calendar import period_week
from scoopline.functions.lookups import SHIFT_HOURS
from scoopline.functions.money import money_mean
from scoopline.functions.rounding import round_half_even

MIN_EMPLOYEES = 2


def _days(months: DataFrame) -> DataFrame:
    """One row per day of each forecast month."""
    first = F.make_date("year", "month", F.lit(1))
    return months.withColumn("date", F.explode(F.sequence(first, F.last_day(first))))


def _share(level: Column, month: Window) -> Column:
    """A row's part of its month in proportion to ``level``; equal parts when the levels add up to nothing."""
    return F.coalesce(F.try_divide(level, F.sum(level).over(month)), 1 / F.count(F.lit(1)).over(month))


def weekly_sales_forecast(forecast: DataFrame, per_hour: DataFrame) -> DataFrame:
    """The monthly ``forecast`` per calendar year and ISO week number.

    Each month is shared out to its days in proportion to what a selling day of
    that weekday usually brings, revenue and tickets apart, from ``per_hour``
    (see :func:`scoopline.operators.sales.hour_sums`). A week cut by the end of the
    forecast, or by the turn of the year, has only its ``days`` inside.
    """
    selling_days = F.count_distinct("_date")
    levels = per_hour.groupBy("weekday").agg(
        (F.coalesce(F.sum("_sum"), F.lit(0)).cast("double") / selling_days).alias("_sales_level"),
        (F.sum("_tickets") / selling_days).alias("_ticket_level"))
    days = _days(forecast.select("year", "month", "total_sales", "tickets")).withColumn("weekday", F.weekday("date"))
    month = Window.partitionBy("year", "month")
    shared = days.join(F.broadcast(levels), "weekday", "left").select(
        F.year("date").alias("year"), F.weekofyear("date").alias("week"),
        (F.col("total_sales") * _share(F.coalesce("_sales_level", F.lit(0.0)), month)).alias("_sales"),
        (F.col("tickets") * _share(F.coalesce("_ticket_level", F.lit(0.0)), month)).alias("_tickets"))
    return shared.groupBy("year", "week").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("_sales").alias("total_sales"), F.sum("_tickets").alias("tickets"),
    ).select("year", "week", period_week(F.col("year"), F.col("week")).alias("period"), "days", "total_sales", "tickets")


def staffing_plan(forecast: DataFrame, per_hour: DataFrame, shifts: DataFrame, min_employees: int = MIN_EMPLOYEES,
                  hours: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Employees and labor cost per date and shift of the first forecast month.

    The month's tickets are shared out to its dates and hours by the usual
    tickets of that weekday and hour. A shift gets as many employees as keep the
    tickets per employee at the shift's past mean, but at least
    ``min_employees``, and no more than these where the past shows no workload.
    ``per_hour`` has one row per sale date and hour, so everything after it is small.
    """
    table = hours or SHIFT_HOURS
    every_shift = F.array(*[F.struct(F.lit(name).alias("shift"), F.lit(start).alias("_start"), F.lit(end).alias("_end"))
                            for name, (start, end) in table.items()])
    names = F.broadcast(forecast.sparkSession.range(1).select(F.inline(every_shift)))
    in_shift = (F.col("hour") >= F.col("_start")) & (F.col("hour") < F.col("_end"))

    selling_days = per_hour.groupBy("weekday").agg(F.count_distinct("_date").alias("_dates"))
    levels = per_hour.groupBy("weekday", "hour").agg(F.sum("_tickets").alias("_n")).join(F.broadcast(selling_days), "weekday").select(
        "weekday", "hour", (F.col("_n") / F.col("_dates")).alias("_level"))
    per_weekday = levels.join(names, in_shift, "left").groupBy("weekday", "shift").agg(F.sum("_level").alias("_level"))
    by_shift = per_weekday.groupBy("weekday").agg(
        F.sum("_level").alias("_all"),
        F.map_from_entries(F.collect_list(F.when(F.col("shift").isNotNull(), F.struct("shift", "_level")))).alias("_levels"))

    sold = per_hour.join(names, in_shift).groupBy(F.col("_date").alias("date"), "shift").agg(F.sum("_tickets").alias("_sold"))
    usual = shifts.join(sold, ["date", "shift"], "left").groupBy("shift").agg(
        F.try_divide(F.sum(F.when(F.col("employees") > 0, F.coalesce("_sold", F.lit(0)))),
                     F.sum(F.when(F.col("employees") > 0, F.col("employees")))).alias("_workload"),
        money_mean("hourly_cost").alias("_cost"))

    ranked = forecast.select("year", "month", "tickets", F.row_number().over(Window.orderBy("year", "month")).alias("_n"))
    days = _days(ranked.where(F.col("_n") == 1)).withColumn("weekday", F.weekday("date")).join(
        F.broadcast(by_shift), "weekday", "left")
    whole = F.sum("_all").over(Window.partitionBy("year", "month"))
    expected = F.coalesce(F.try_divide(F.col("tickets") * F.try_element_at("_levels", F.col("shift")), F.col("_whole")), F.lit(0.0))
    needed = F.ceil(F.try_divide(F.col("expected_tickets"), F.when(F.col("_workload") > 0, F.col("_workload"))))
    return (
        days.withColumn("_whole", whole).select("date", "tickets", "_levels", "_whole", F.inline(every_shift))
        .withColumn("expected_tickets", expected)
        .join(F.broadcast(usual), "shift", "left")
        .withColumn("employees", F.greatest(needed, F.lit(min_employees)).cast("int"))
        .select("date", "shift", "expected_tickets", "employees",
                round_half_even(F.col("employees") * (F.col("_end") - F.col("_start")) * F.col("_cost"), 2).alias("labor_cost"))
    )


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text in composed characters, for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def ingredient_list(text: Column) -> Column:
    """The distinct ingredients that a product's text names, in lower case with single blanks.

    They stand between commas, up to the first full stop before white space or
    the end; a notice on traces follows it. Null or blank text has none.
    """
    named = F.regexp_replace(_composed(F.lower(_composed(text))), r"(?sU)\.(?:\s.*)?\z", "")
    parts = F.transform(F.split(named, ","), lambda p: F.regexp_replace(F.regexp_replace(p, r"(?U)\s+", " "), "^ | $", ""))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def ingredient_requirements(plan: DataFrame, products: DataFrame) -> DataFrame:
    """Ingredients that the production ``plan`` needs, with the units of ice cream each goes into.

    Products of the plan that name no ingredient form a row with a null
    ``ingredient``. The catalog has a fixed size and is broadcast.
    """
    named = F.broadcast(products.select("product_id", ingredient_list(F.col("ingredients")).alias("_ingredients")))
    days = F.day(F.last_day(F.to_date(F.concat("period", F.lit("-01")))))
    used = plan.join(named, "product_id", "left").select(
        "product_id", "suggested_daily_units", days.alias("_days"), F.explode_outer("_ingredients").alias("ingredient"))
    return used.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("products"),
        round_half_even(F.sum("suggested_daily_units"), 1).alias("daily_units"),
        F.max("_days").alias("_days"),
    ).select("ingredient", "products", "daily_units", round_half_even(F.col("daily_units") * F.col("_days"), 1).alias("month_units"))
