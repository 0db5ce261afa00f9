"""Sales marts over the enriched tickets: by month, week, hour, segment, payment method and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoopline.functions.calendar import month_name, period_month, period_week
from scoopline.functions.lookups import fee_rate
from scoopline.functions.money import money, money_mean, money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.operators.union import tagged_union
from scoopline.sources.tables import distinct_tickets


def customer_sums(tickets: DataFrame, keys: list[str]) -> DataFrame:
    """Exact revenue, tickets and tickets with a total per ``keys`` and customer. They add up over any split of the tickets."""
    return tickets.groupBy(*keys, "customer_id").agg(
        money_sum("total").alias("_sum"),
        F.count(money("total")).alias("_n"),
        F.count(F.lit(1)).alias("_tickets"),
    )


def sales_stats(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, tickets, mean ticket and distinct customers per ``keys``.

    The distinct count runs in two stages: first per (keys, customer_id), which
    spreads the shuffle over all partitions and collapses hot customers
    map-side, then per keys over the much smaller partials. Spark's own plan for
    one distinct aggregate would shuffle on ``keys`` alone and use only as many
    reducers as there are months or segments.
    """
    return _stats_of_customers(customer_sums(enriched, keys), keys)


def segment_stats(tickets: DataFrame, customers: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """:func:`sales_stats` per customer segment and ``keys``, for tickets of customers with a segment.

    Tickets are summed per customer first, so the join has one row per customer
    and ``keys`` however many tickets the walk-in account holds.
    """
    keys = keys or []
    segments = customers.where(F.col("segment").isNotNull()).select("customer_id", "segment")
    sums = customer_sums(tickets.where(F.col("customer_id").isNotNull()), keys)
    return _stats_of_customers(sums.join(segments, "customer_id"), ["segment", *keys])


def customer_totals(per_customer: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`customer_sums` added up per ``keys``, with the number of distinct customers."""
    return per_customer.groupBy(*keys).agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.sum("_tickets").alias("tickets"),
        F.count("customer_id").alias("unique_customers"),
    )


def _stats_of_customers(per_customer: DataFrame, keys: list[str]) -> DataFrame:
    return stats_of_totals(customer_totals(per_customer, keys), keys)


def stats_of_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """The measures of :func:`sales_stats` from :func:`customer_totals`."""
    return totals.select(
        *keys,
        round_half_even(F.col("_sum").cast("double"), 2).alias("total_sales"),
        F.col("tickets").cast("long").alias("tickets"),
        round_half_even(F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")), 2).alias("avg_ticket"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.col("_sum").alias("_exact_sum"),
    )


def monthly_sales(enriched: DataFrame) -> DataFrame:
    """Revenue, tickets, mean ticket and distinct customers per calendar month."""
    return monthly_rows(sales_stats(enriched.where(F.col("ts").isNotNull()), ["year", "month"]))


def monthly_rows(stats: DataFrame) -> DataFrame:
    """Monthly measures under their period labels."""
    return stats.select(
        "year", "month",
        month_name(F.col("month")).alias("month_name"),
        period_month(F.col("year"), F.col("month")).alias("period"),
        "total_sales", "tickets", "avg_ticket", "unique_customers",
    )


def weekly_sales(enriched: DataFrame, iso_year: bool = False) -> DataFrame:
    """The monthly measures per calendar year and ISO week number.

    By default the year is the calendar year, so the last days of December can
    share week 1 with early January. ``iso_year=True`` uses the ISO week-year.
    """
    source = enriched.where(F.col("ts").isNotNull())
    if iso_year:
        source = source.withColumn("year", F.extract(F.lit("YEAROFWEEK"), F.col("ts")))
    return weekly_rows(sales_stats(source, ["year", "week"]))


def weekly_rows(stats: DataFrame) -> DataFrame:
    """Weekly measures under their period labels."""
    return stats.select(
        "year", "week", period_week(F.col("year"), F.col("week")).alias("period"),
        "total_sales", "tickets", "avg_ticket", "unique_customers",
    )


PERIOD_COLUMNS = ["kind", "period", "year", "month", "month_name", "week", "total_sales", "tickets", "avg_ticket",
                  "unique_customers"]


def period_sales_mart(monthly: DataFrame, weekly: DataFrame) -> DataFrame:
    """Monthly rows (kind 'mensual') and weekly rows (kind 'semanal') in one table."""
    return tagged_union({"mensual": monthly, "semanal": weekly}, PERIOD_COLUMNS)


def hourly_traffic(enriched: DataFrame) -> DataFrame:
    """Tickets per (hour, weekday), with tickets per selling day and a traffic label.

    The divisor is the number of distinct dates of that weekday with any ticket.
    Cells with no tickets are not filled in. Labels compare each cell's rounded
    average with the 0.75 and 0.5 quantiles over all cells; the cells are at
    most 24 x 7, so the quantile window over them is bounded. Tickets are read
    once: they are counted per date and hour, and each date counts as a selling
    day in the cell of its first hour.
    """
    return traffic_of_hours(hour_sums(enriched))


def hour_sums(enriched: DataFrame) -> DataFrame:
    """Tickets, exact revenue and tickets with a total per sale date and hour. They add up over any split of the tickets."""
    return enriched.where(F.col("ts").isNotNull()).groupBy(
        F.to_date("ts").alias("_date"), "hour", "weekday", "day_name").agg(
            F.count(F.lit(1)).alias("_tickets"),
            money_sum("total").alias("_sum"),
            F.count(money("total")).alias("_n"),
        )


def traffic_of_hours(per_hour: DataFrame) -> DataFrame:
    """:func:`hourly_traffic` from :func:`hour_sums`."""
    opens = F.row_number().over(Window.partitionBy("_date").orderBy("hour")) == 1
    cells = per_hour.withColumn("_opens", opens.cast("long")).groupBy("hour", "weekday", "day_name").agg(
        F.sum("_tickets").alias("total_tickets"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.sum("_opens").alias("_opens"),
    )
    days = F.sum("_opens").over(Window.partitionBy("weekday"))
    with_avg = cells.withColumn("avg_tickets", round_half_even(F.col("total_tickets") / days, 2))
    everything = Window.partitionBy()
    p75 = F.percentile("avg_tickets", 0.75).over(everything)
    p50 = F.percentile("avg_tickets", 0.5).over(everything)
    label = (F.when(F.col("avg_tickets") >= F.col("_p75"), "Hora pico")
             .when(F.col("avg_tickets") >= F.col("_p50"), "Hora normal")
             .otherwise("Hora baja"))
    return (
        with_avg.withColumn("_p75", p75).withColumn("_p50", p50)
        .select(
            "hour", "weekday", "day_name", "avg_tickets",
            F.col("total_tickets").cast("long").alias("total_tickets"),
            round_half_even(F.col("_sum").cast("double"), 2).alias("total_revenue"),
            round_half_even(F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")), 2).alias("avg_ticket"),
            label.alias("classification"),
        )
    )


def segment_performance(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per customer segment with its revenue share and profile figures, over distinct tickets.

    Segments are compared as stored. Shares are over the segments returned, from
    unrounded sums; the window runs over one row per segment.
    """
    return performance_of_customers(customer_sums(tickets, []), customers)


def performance_of_customers(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`segment_performance` from :func:`customer_sums` without further keys."""
    segments = customers.where(F.col("segment").isNotNull()).select("customer_id", "segment")
    stats = _stats_of_customers(per_customer.join(segments, "customer_id"), ["segment"])
    profile = customers.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_mean("profile_avg_ticket").alias("_profile_mean"),
    )
    share = F.try_divide(F.col("_exact_sum").cast("double") * 100.0,
                         F.sum(F.col("_exact_sum")).over(Window.partitionBy()).cast("double"))
    return (
        stats.join(profile, "segment", "left")
        .select(
            "segment",
            F.col("total_sales").alias("total_revenue"),
            "tickets", "avg_ticket", "unique_customers",
            F.col("customers").cast("long").alias("customers"),
            round_half_even(share, 2).alias("revenue_share_pct"),
            round_half_even(F.col("_profile_mean"), 2).alias("profile_avg_ticket"),
        )
    )


def payment_mix(enriched: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Amount, transactions, shares and fee cost per payment method.

    Tickets with a null method are left out, also from the shares. Fee rates
    are looked up by exact text; any other method pays none.
    """
    return mix_of_methods(method_sums(enriched), rates)


def method_sums(enriched: DataFrame) -> DataFrame:
    """Exact revenue, tickets and tickets with a total per payment method. They add up over any split of the tickets."""
    return enriched.where(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(
        money_sum("total").alias("_sum"),
        F.count(F.lit(1)).alias("transactions"),
        F.count(money("total")).alias("_n"),
    )


def mix_of_methods(per_method: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """:func:`payment_mix` from :func:`method_sums`."""
    everything = Window.partitionBy()
    amount = F.col("_sum").cast("double")
    rate = fee_rate(F.col("payment_method"), rates)
    return per_method.select(
        "payment_method",
        round_half_even(amount, 2).alias("amount"),
        F.col("transactions").cast("long").alias("transactions"),
        round_half_even(F.try_divide(amount, F.col("_n").cast("double")), 2).alias("avg_ticket"),
        round_half_even(F.try_divide(F.col("transactions") * 100.0, F.sum("transactions").over(everything).cast("double")), 2).alias("tx_share_pct"),
        round_half_even(F.try_divide(amount * 100.0, F.sum(F.col("_sum")).over(everything).cast("double")), 2).alias("amount_share_pct"),
        rate.alias("fee_rate"),
        round_half_even(amount * rate, 2).alias("fee_cost"),
    )


def daily_sales(tickets: DataFrame) -> DataFrame:
    """Tickets, exact revenue sum and mean ticket per sale date, over distinct tickets."""
    return (
        distinct_tickets(tickets, ["ticket_id", "ts", "total"]).where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            money_sum("total").alias("_sum"),
            money_mean("total").alias("_mean"),
        )
    )


def daily_sales_weather(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily revenue and tickets beside that day's temperature, rain and holiday."""
    w = F.broadcast(weather.select(F.col("date").alias("sale_date"), "temperature", "precipitation", "holiday"))
    return daily_sales(tickets).join(w, "sale_date", "left").select(
        "sale_date",
        F.col("tickets").cast("long").alias("tickets"),
        round_half_even(F.col("_sum").cast("double"), 2).alias("revenue"),
        round_half_even(F.col("_mean"), 2).alias("avg_ticket"),
        F.weekday("sale_date").alias("weekday"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("precipitation").cast("double").alias("precipitation"),
        "holiday",
    )


def approx_monthly_unique_customers(enriched: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact tickets and HyperLogLog++ distinct customers per month, in bounded memory.

    ``relative_sd`` is the sketch's target standard error; 0.01 keeps the
    estimate well inside a 5% error.
    """
    return (
        enriched.where(F.col("ts").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.approx_count_distinct("customer_id", rsd=relative_sd).alias("unique_customers_estimate"),
        )
        .select("year", "month", F.col("tickets").cast("long").alias("tickets"),
                F.col("unique_customers_estimate").cast("long").alias("unique_customers_estimate"))
    )
