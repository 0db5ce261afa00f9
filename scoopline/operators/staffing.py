"""Staffing marts: per-shift hours, labor cost and ticket load, and monthly labor cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.functions.lookups import OTHER_SHIFT_HOURS, SHIFT_HOURS, shift_bounds
from scoopline.functions.money import money
from scoopline.functions.rounding import round_half_even


def shift_staffing(shifts: DataFrame, enriched: DataFrame, hours: dict[str, tuple[int, int]] | None = None,
                   other: tuple[int, int] = OTHER_SHIFT_HOURS) -> DataFrame:
    """Per date and shift: hours, staff, labor cost, average tickets in its hours and tickets per employee.

    The enriched tickets are reduced to counts per (date, hour), at most 24 rows
    a day. From those, tickets per hour of day (24 rows) are matched to each
    shift name's [start, end) range, and divided by the number of selling
    dates, a scalar subquery. The shift's figure is the same on every date.
    """
    per_date_hour = (
        enriched.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("_d"), F.col("hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return staffing_of_hours(shifts, per_date_hour, hours, other)


def staffing_of_hours(shifts: DataFrame, per_date_hour: DataFrame, hours: dict[str, tuple[int, int]] | None = None,
                      other: tuple[int, int] = OTHER_SHIFT_HOURS) -> DataFrame:
    """:func:`shift_staffing` from the number of tickets (``_n``) per sale date (``_d``) and hour."""
    table = hours or SHIFT_HOURS
    per_hour = per_date_hour.groupBy("hour").agg(F.sum("_n").alias("_n"))
    selling_dates = per_date_hour.select(F.count_distinct("_d")).scalar()
    start, end = shift_bounds(F.col("shift"), table, other)
    names = shifts.select("shift").distinct().select("shift", start.alias("_start"), end.alias("_end"))
    per_shift = (
        names.join(F.broadcast(per_hour), (F.col("hour") >= F.col("_start")) & (F.col("hour") < F.col("_end")), "left")
        .groupBy("shift")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_tickets"))
        .select("shift", F.coalesce(round_half_even(F.try_divide(F.col("_tickets").cast("double"), selling_dates.cast("double")), 2), F.lit(0.0)).alias("avg_tickets_shift"))
    )
    rows = shifts.join(F.broadcast(per_shift), "shift", "left")
    hours_worked = end - start
    cost = round_half_even((money("hourly_cost") * hours_worked * F.col("employees")).cast("double"), 2)
    per_employee = (
        F.when(F.col("employees").isNull(), F.lit(None).cast("double"))
        .when(F.col("employees") == 0, F.lit(0.0))
        .otherwise(round_half_even(F.col("avg_tickets_shift") / F.col("employees"), 2))
    )
    return rows.select(
        "date", "shift",
        start.alias("start_hour"), end.alias("end_hour"),
        "employees",
        F.col("hourly_cost").cast("double").alias("hourly_cost"),
        cost.alias("shift_cost"),
        F.coalesce(F.col("avg_tickets_shift"), F.lit(0.0)).alias("avg_tickets_shift"),
        per_employee.alias("tickets_per_employee"),
    )


def monthly_labor_cost(staffing: DataFrame, monthly: DataFrame) -> DataFrame:
    """Labor cost and staffed shifts per month of the staffing dates, against that month's revenue."""
    labor = staffing.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(F.col("shift_cost").cast("decimal(20,2)")).alias("_cost"),
        F.count(F.when(F.col("employees") > 0, F.lit(1))).alias("staffed_shifts"),
    )
    revenue = monthly.select("year", "month", F.col("total_sales").alias("_revenue"))
    joined = labor.join(F.broadcast(revenue), ["year", "month"], "left")
    cost = F.coalesce(round_half_even(F.col("_cost").cast("double"), 2), F.lit(0.0))
    rev = F.coalesce(F.col("_revenue"), F.lit(0.0))
    return joined.select(
        "year", "month",
        cost.alias("labor_cost"),
        F.col("staffed_shifts").cast("long").alias("staffed_shifts"),
        rev.alias("revenue"),
        F.when(rev != 0, round_half_even(cost / rev, 4)).alias("labor_share"),
    )
