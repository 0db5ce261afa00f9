"""Demand analysis: what weather and calendar do to sales, and how customers come back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoopline.functions.calendar import period_month
from scoopline.functions.lookups import flavor_of_product
from scoopline.functions.money import money, money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.operators.sales import customer_sums, daily_sales
from scoopline.sources.tables import distinct_lines, distinct_tickets

TEMPERATURE_BAND = 5
RECENCY_BANDS = ((30, "activo"), (90, "en riesgo"))
LAPSED = "perdido"


def flavor_temperature_response(tickets: DataFrame, lines: DataFrame, weather: DataFrame,
                                band: int = TEMPERATURE_BAND) -> DataFrame:
    """Units and revenue per flavor, temperature band and rain, per selling day of that weather.

    Days are sale dates with a weather row whose temperature and precipitation
    are known; a band starts at a multiple of ``band`` degrees and a day is
    rainy when precipitation is above 0. Lines are reduced to (date, product)
    before the fixed-size weather table is joined, and the per-condition day
    counts come from the daily ticket dates.
    """
    w = F.broadcast(weather.where(F.col("temperature").isNotNull() & F.col("precipitation").isNotNull()).select(
        F.col("date").alias("sale_date"),
        (F.floor(F.col("temperature") / band) * band).cast("int").alias("temp_band"),
        (F.col("precipitation") > 0).alias("rainy"),
    ))
    t = distinct_tickets(tickets, ["ticket_id", "ts"]).where(F.col("ts").isNotNull()).select(
        "ticket_id", F.to_date("ts").alias("sale_date"))
    per_day_product = (
        distinct_lines(lines, ["quantity", "unit_price"]).join(t, "ticket_id", "inner")
        .groupBy("sale_date", "product_id")
        .agg(F.sum("quantity").alias("_units"),
             F.sum(F.coalesce(money("unit_price") * F.col("quantity"), F.lit(0))).alias("_revenue"))
        .withColumn("flavor", flavor_of_product(F.col("product_id")))
        .where(F.col("flavor").isNotNull())
    )
    days = t.select("sale_date").distinct().join(w, "sale_date", "inner").groupBy("temp_band", "rainy").agg(
        F.count(F.lit(1)).alias("days"))
    sold = per_day_product.join(w, "sale_date", "inner").groupBy("flavor", "temp_band", "rainy").agg(
        F.sum("_units").alias("units"), F.sum("_revenue").alias("_revenue"))
    return sold.join(F.broadcast(days), ["temp_band", "rainy"], "inner").select(
        "flavor", "temp_band", "rainy",
        F.col("days").cast("long").alias("days"),
        F.col("units").cast("long").alias("units"),
        round_half_even(F.col("_revenue").cast("double"), 2).alias("revenue"),
        round_half_even(F.col("units") / F.col("days"), 2).alias("avg_daily_units"),
    )


def customer_recency(tickets: DataFrame, customers: DataFrame, bands=RECENCY_BANDS, lapsed: str = LAPSED) -> DataFrame:
    """Per buying customer: last purchase, days since it, purchases, spend and a recency band.

    Days are counted back from the last sale date in the data (a scalar
    subquery), and the bands are fixed thresholds in days, so no window over
    all customers is needed. Tickets are summed per customer before the
    customer join.
    """
    t = distinct_tickets(tickets, ["ticket_id", "ts", "customer_id", "total"]).where(
        F.col("ts").isNotNull() & F.col("customer_id").isNotNull())
    last_day = t.select(F.max(F.to_date("ts"))).scalar()
    per_customer = t.groupBy("customer_id").agg(
        F.max(F.to_date("ts")).alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        money_sum("total").alias("_spent"),
    )
    c = customers.select("customer_id", "name", "segment")
    days = F.datediff(last_day, F.col("last_purchase"))
    band = F.lit(lapsed)
    for limit, name in reversed(bands):
        band = F.when(days <= limit, F.lit(name)).otherwise(band)
    return per_customer.join(c, "customer_id", "left").select(
        "customer_id", "name", "segment", "last_purchase",
        days.cast("int").alias("days_since_last"),
        F.col("purchases").cast("long").alias("purchases"),
        F.coalesce(round_half_even(F.col("_spent").cast("double"), 2), F.lit(0.0)).alias("total_spent"),
        band.alias("recency_band"),
    )


def channel_mix(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly revenue, units, lines and revenue share per sales channel, by the month of the ticket's sale.

    Distinct lines whose ticket exists with a timestamp count; channels are
    taken as stored (null forms its own group). Lines and tickets are both
    partitioned on ticket_id, so their join needs no further shuffle; the
    per-month share window runs over the few channel rows of each month.
    """
    t = distinct_tickets(tickets, ["ticket_id", "ts"]).where(F.col("ts").isNotNull()).select(
        "ticket_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
    per_channel = (
        distinct_lines(lines, ["quantity", "unit_price", "channel"]).join(t, "ticket_id", "inner")
        .groupBy("year", "month", "channel")
        .agg(F.sum(F.coalesce(money("unit_price") * F.col("quantity"), F.lit(0))).alias("_revenue"),
             F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    month = Window.partitionBy("year", "month")
    share = F.try_divide(F.col("_revenue").cast("double") * 100.0, F.sum("_revenue").over(month).cast("double"))
    return per_channel.select(
        "year", "month", "channel",
        round_half_even(F.col("_revenue").cast("double"), 2).alias("revenue"),
        F.col("units").cast("long").alias("units"),
        F.col("lines").cast("long").alias("lines"),
        round_half_even(share, 2).alias("revenue_share_pct"),
    )


def customer_retention(tickets: DataFrame) -> DataFrame:
    """How many of each month's new customers come back in every later month, and what they spend.

    A customer belongs to the cohort of the month of their first ticket. Tickets
    are added up per customer and month first, which collapses the walk-in
    account inside each task. Months without returns are filled in up to the last
    month with a known customer.
    """
    def label(month: Column) -> Column:
        return period_month(F.floor(month / 12), month % 12 + 1)

    sold = distinct_tickets(tickets, ["ts", "customer_id", "total"]).where("ts IS NOT NULL AND customer_id IS NOT NULL")
    visits = customer_sums(sold.withColumn("month", F.year("ts") * 12 + F.month("ts") - 1), ["month"])
    cohorts = visits.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("_sum").alias("_sum"))
    # One row per cohort and month from here on.
    sizes = cells.withColumn("last", F.max("month").over(Window.partitionBy())).where("cohort = month").select(
        "cohort", F.col("active").alias("cohort_size"), F.explode(F.sequence("cohort", "last")).alias("month"))
    active = F.coalesce("active", F.lit(0))
    return sizes.join(cells, ["cohort", "month"], "left").select(
        label(F.col("cohort")).alias("cohort"),
        (F.col("month") - F.col("cohort")).cast("int").alias("month_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        active.cast("long").alias("active_customers"),
        round_half_even(100.0 * active / F.col("cohort_size"), 2).alias("retention_pct"),
        F.coalesce(round_half_even(F.col("_sum").cast("double"), 2), F.lit(0.0)).alias("revenue"))


DRIVERS = ["warmth", "rain", "heavy_rain", "holiday", "friday", "weekend", "trend", "sin12", "cos12"]
# Terms without an amount of their own, for which days aren't counted.
SMOOTH_DRIVERS = ["trend", "sin12", "cos12"]


def driver_days(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per sale date with known weather: the logarithm of its tickets and the value of every driver."""
    day = F.weekday("date")
    rows = daily_sales(tickets).withColumnRenamed("sale_date", "date").join(
        F.broadcast(weather.where("temperature IS NOT NULL AND precipitation IS NOT NULL")), "date")
    angle = F.lit(2.0) * F.pi() * F.month("date") / F.lit(12.0)
    drivers = {
        "warmth": F.greatest(F.col("temperature") - 20, F.lit(0)),
        "rain": (F.col("precipitation") > 10) & (F.col("precipitation") <= 25),
        "heavy_rain": F.col("precipitation") > 25,
        "holiday": F.coalesce(F.col("holiday") != "", F.lit(False)),
        "friday": day == 4,
        "weekend": day >= 5,
        "trend": F.date_diff("date", F.min("date").over(Window.partitionBy())),
        "sin12": F.sin(angle),
        "cos12": F.cos(angle),
    }
    return rows.select("date", F.log("tickets").alias("log_tickets"), *[drivers[d].cast("double").alias(d) for d in DRIVERS])


def least_squares(rows: DataFrame, terms: list[str], target: str) -> DataFrame:
    """Least squares of ``target`` on ``terms`` with an intercept, over any number of rows: ``term``, ``coefficient``, ``days``, ``r2``.

    The rows are reduced to their means and covariances, in one aggregate that
    combines inside each task; only this one row is solved. Collinear terms get the
    solution of least norm. ``days`` counts the rows in which a term is above 0.
    Without rows there is no result.
    """
    both = [*terms, target]
    moments = rows.agg(
        F.count(F.lit(1)).alias("rows"), (F.min(target) == F.max(target)).alias("constant"),
        F.array(*[F.avg(c) for c in both]).alias("means"), F.array(*[F.count_if(F.col(c) > 0) for c in terms]).alias("days"),
        F.array(*[F.covar_pop(a, b) for i, a in enumerate(both) for b in both[:i + 1]]).alias("spread"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                spread = np.zeros((len(both), len(both)))
                spread[np.tril_indices(len(both))] = row.spread
                spread += np.tril(spread, -1).T
                x, xy, yy = spread[:-1, :-1], spread[:-1, -1], spread[-1, -1]
                found = np.linalg.pinv(x, rcond=1e-13, hermitian=True) @ xy
                r2 = None if row.constant else 1 - (yy - 2 * found @ xy + found @ x @ found) / yy
                intercept = row.means[-1] - found @ row.means[:-1]
                yield pd.DataFrame({"term": ["intercept", *terms], "coefficient": [intercept, *found],
                                    "days": pd.array([None, *row.days], dtype="Int64"), "r2": r2})

    return moments.where("rows > 0").mapInPandas(solve, "term string, coefficient double, days long, r2 double")


def demand_drivers(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """What warmth, rain, holidays and weekdays each add to or take from a day's tickets, in per cent.

    Warmth is counted per degree above 20 °C; rain lies above 10 and up to 25 mm,
    heavy rain above. Trend and season are terms as well, so that they aren't taken
    for the weather's effect.
    """
    fitted = least_squares(driver_days(tickets, weather), DRIVERS, "log_tickets")
    return fitted.select(
        "term", "coefficient",
        F.when(F.col("term") != "intercept", 100 * (F.exp("coefficient") - 1)).alias("effect_pct"),
        F.when(~F.col("term").isin("intercept", *SMOOTH_DRIVERS), F.col("days")).alias("days"), "r2")
