"""Calendar operators: the day spine of the sale period, holidays and weather coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopline.functions.lookups import HOLY_WEEK_MONDAYS, HOLY_WEEK_NAME, RECURRING_HOLIDAYS
from scoopline.functions.money import money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.sources.tables import distinct_tickets


def date_spine(tickets: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale date, both included, with no gaps.

    The bounds come from one global min/max aggregate; the spine is as long as
    the sale period in days.
    """
    bounds = tickets.where(F.col("ts").isNotNull()).agg(
        F.min(F.to_date("ts")).alias("_start"), F.max(F.to_date("ts")).alias("_end"))
    return bounds.where(F.col("_start").isNotNull()).select(
        F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 DAY"))).alias("date"))


def dated_holidays(spark: SparkSession, mondays: list[str] | None = None, name: str = HOLY_WEEK_NAME,
                   days: int = 5) -> DataFrame:
    """Dated holidays: ``days`` consecutive days from each listed Monday."""
    firsts = spark.createDataFrame([(m,) for m in (mondays or HOLY_WEEK_MONDAYS)], "monday string")
    return firsts.select(
        F.explode(F.sequence(F.to_date("monday"), F.date_add(F.to_date("monday"), days - 1))).alias("date"),
        F.lit(name).alias("_dated"),
    )


def tag_holidays(df: DataFrame, date_col: str = "date", recurring: dict[str, str] | None = None,
                 dated: DataFrame | None = None) -> DataFrame:
    """Add ``holiday``: a dated entry if any, else the recurring name of its month-day, else ''.

    The recurring list is a literal map and the dated list a broadcast join,
    both of fixed size.
    """
    table = recurring or RECURRING_HOLIDAYS
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    month_day = F.date_format(F.col(date_col), "MM-dd")
    if dated is None:
        dated = dated_holidays(df.sparkSession)
    d = F.broadcast(dated.select(F.col("date").alias("_dated_date"), "_dated"))
    joined = df.join(d, F.col(date_col) == F.col("_dated_date"), "left")
    holiday = F.coalesce(F.col("_dated"), F.try_element_at(m, month_day), F.lit(""))
    return joined.withColumn("holiday", holiday).drop("_dated_date", "_dated")


def holiday_calendar(tickets: DataFrame) -> DataFrame:
    """Holiday name of every day of the sale period from the shop's fixed lists."""
    return tag_holidays(date_spine(tickets)).select("date", "holiday")


def holiday_sales(tickets: DataFrame) -> DataFrame:
    """Average daily revenue and tickets per holiday name, '' standing for ordinary days.

    Days are the calendar days with at least one ticket; sales are first summed
    per day, then the fixed-size calendar is joined to the daily rows.
    """
    daily = distinct_tickets(tickets, ["ticket_id", "ts", "total"]).where(F.col("ts").isNotNull()).groupBy(
        F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("_tickets"), money_sum("total").alias("_sum"))
    tagged = tag_holidays(daily)
    per_holiday = tagged.groupBy("holiday").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("_sum").alias("_sum"),
        F.sum("_tickets").alias("_tickets"),
    )
    return per_holiday.select(
        "holiday",
        F.col("days").cast("long").alias("days"),
        round_half_even(F.coalesce(F.col("_sum"), F.lit(0)).cast("double") / F.col("days"), 2).alias("avg_daily_revenue"),
        round_half_even(F.col("_tickets") / F.col("days"), 2).alias("avg_daily_tickets"),
    )


def weather_coverage(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """Sale dates with no weather row ('missing') or a null temperature or rain ('null_value')."""
    daily = distinct_tickets(tickets, ["ticket_id", "ts"]).where(F.col("ts").isNotNull()).groupBy(
        F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("tickets"))
    w = F.broadcast(weather.select("date", "temperature", "precipitation", F.lit(True).alias("_present")))
    joined = daily.join(w, "date", "left")
    reason = (F.when(F.col("_present").isNull(), F.lit("missing"))
              .when(F.col("temperature").isNull() | F.col("precipitation").isNull(), F.lit("null_value")))
    return joined.select("date", F.col("tickets").cast("long").alias("tickets"), reason.alias("reason")).where(
        F.col("reason").isNotNull())
