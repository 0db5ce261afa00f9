"""Silver tables: enriched tickets, the product catalog, customer profiles and line detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from scoopline.functions.calendar import calendar_parts
from scoopline.functions.lookups import flavor_of_product
from scoopline.functions.money import money_mean, money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.operators.joins import left_join_nonnull
from scoopline.sources.tables import distinct_lines, distinct_tickets

ENRICHED_COLUMNS = [
    "ticket_id", "ts", "year", "month", "month_name", "week", "weekday", "day_name", "hour",
    "payment_method", "total", "line_count", "customer_id", "customer_name", "customer_segment",
    "customer_business_type", "customer_profile_avg_ticket", "customer_favorite_flavor",
    "customer_frequency", "customer_location", "temperature", "precipitation", "holiday",
]


ENRICHED_SCHEMA = StructType([
    StructField("ticket_id", LongType()), StructField("ts", TimestampNTZType()),
    StructField("year", IntegerType()), StructField("month", IntegerType()), StructField("month_name", StringType()),
    StructField("week", IntegerType()), StructField("weekday", IntegerType()), StructField("day_name", StringType()),
    StructField("hour", IntegerType()), StructField("payment_method", StringType()), StructField("total", DoubleType()),
    StructField("line_count", LongType()), StructField("customer_id", LongType()),
    StructField("customer_name", StringType()), StructField("customer_segment", StringType()),
    StructField("customer_business_type", StringType()), StructField("customer_profile_avg_ticket", DoubleType()),
    StructField("customer_favorite_flavor", StringType()), StructField("customer_frequency", StringType()),
    StructField("customer_location", StringType()), StructField("temperature", DoubleType()),
    StructField("precipitation", DoubleType()), StructField("holiday", StringType()),
])


def line_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines per ticket_id.

    Only the key columns are read. Copies are removed on the line key, then the
    per-ticket count combines map-side; the result
    is partitioned on ticket_id for the join to the tickets.
    """
    return distinct_lines(lines, []).groupBy("ticket_id").agg(F.count(F.lit(1)).alias("line_count"))


def customer_attributes(customers: DataFrame) -> DataFrame:
    """Customer columns under the names the enriched table uses."""
    return customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("segment").alias("customer_segment"),
        F.col("business_type").alias("customer_business_type"),
        F.col("profile_avg_ticket").cast("double").alias("customer_profile_avg_ticket"),
        F.col("favorite_flavor").alias("customer_favorite_flavor"),
        F.col("purchase_frequency").alias("customer_frequency"),
        F.col("location").alias("customer_location"),
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Weather keyed by date. The table has one row per day and does not grow, so it is broadcast."""
    return F.broadcast(weather.select(
        F.col("date").alias("_weather_date"),
        F.col("temperature").alias("_temperature"),
        F.col("precipitation").alias("_precipitation"),
        F.col("holiday").alias("_holiday"),
    ))


def enrich_tickets(tickets: DataFrame, counts: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Enrich already de-duplicated tickets with per-ticket line counts, customer and weather.

    All three joins are left joins, so every ticket stays. Missing temperature
    and precipitation become 0 and a missing holiday ''. Customer columns stay
    null when no customer matches. Anonymous tickets (null customer) are spread
    over all partitions of the customer join.
    """
    parts = calendar_parts(F.col("ts"))
    with_counts = tickets.join(counts, "ticket_id", "left")
    joined = (
        left_join_nonnull(with_counts, customer_attributes(customers), "customer_id")
        .join(daily_weather(weather), F.to_date(F.col("ts")) == F.col("_weather_date"), "left")
    )
    return joined.select(
        "ticket_id", "ts", *[parts[k].alias(k) for k in ("year", "month", "month_name", "week", "weekday", "day_name", "hour")],
        "payment_method",
        F.col("total").cast("double").alias("total"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        "customer_id", "customer_name", "customer_segment", "customer_business_type",
        "customer_profile_avg_ticket", "customer_favorite_flavor", "customer_frequency", "customer_location",
        F.coalesce(F.col("_temperature").cast("double"), F.lit(0.0)).alias("temperature"),
        F.coalesce(F.col("_precipitation").cast("double"), F.lit(0.0)).alias("precipitation"),
        F.coalesce(F.col("_holiday"), F.lit("")).alias("holiday"),
    )


def ticket_calendar(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with their calendar parts and total, without customer or weather columns.

    It has the columns of the enriched table that the sales marts read and the
    same rows, so marts over it equal marts over the enriched table while
    skipping the customer join.
    """
    return calendar_of_tickets(distinct_tickets(tickets, ["ticket_id", "ts", "customer_id", "payment_method", "total"]))


def calendar_of_tickets(tickets: DataFrame) -> DataFrame:
    """:func:`ticket_calendar` of already de-duplicated tickets."""
    parts = calendar_parts(F.col("ts"))
    return tickets.select(
        "ticket_id", "ts", *[parts[k].alias(k) for k in ("year", "month", "month_name", "week", "weekday", "day_name", "hour")],
        "payment_method", F.col("total").cast("double").alias("total"), "customer_id",
    )


def enriched_sales(tickets: DataFrame, lines: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per distinct ticket with calendar parts, customer, weather and line count.

    Tickets without lines, with a null timestamp or with an unknown customer
    are kept. The customer join is a shuffle join on customer_id whose hot keys
    (the walk-in account, anonymous sales) are split by adaptive skew handling.
    """
    return enrich_tickets(distinct_tickets(tickets), line_counts(lines), customers, weather)


def product_catalog(products: DataFrame, flavors: list[str] | None = None, per_flavor: int = 5) -> DataFrame:
    """Products with the flavor named by the id, unit margin and margin ratio (a fraction)."""
    diff = F.col("list_price") - F.col("unit_cost")
    return products.select(
        "product_id",
        flavor_of_product(F.col("product_id"), flavors, per_flavor).alias("flavor"),
        "category",
        F.col("unit_cost").cast("double").alias("unit_cost"),
        F.col("list_price").cast("double").alias("list_price"),
        "ingredients",
        round_half_even(F.try_divide(diff.cast("double"), F.col("list_price").cast("double")), 4).alias("margin_ratio"),
        round_half_even(diff.cast("double"), 2).alias("margin"),
    )


def customer_profiles(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every customer with a purchase summary over their distinct tickets.

    Tickets are aggregated per customer before the join, so the hot walk-in
    account is reduced map-side to one partial row per task and the join sees
    one row per customer on both sides.
    """
    return profiles_of_tickets(customers, distinct_tickets(tickets, ["ticket_id", "customer_id", "total", "ts"]))


def profiles_of_tickets(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """:func:`customer_profiles` from already de-duplicated tickets."""
    stats = (
        tickets
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            money_sum("total").alias("_spent"),
            F.count(F.lit(1)).alias("_purchases"),
            money_mean("total").alias("_mean"),
            F.max("ts").alias("_last"),
            F.min("ts").alias("_first"),
        )
    )
    joined = customers.join(stats, "customer_id", "left")
    summary = F.struct(
        F.coalesce(round_half_even(F.col("_spent").cast("double"), 2), F.lit(0.0)).alias("total_spent"),
        F.coalesce(F.col("_purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(round_half_even(F.col("_mean"), 2), F.lit(0.0)).alias("avg_ticket"),
        F.col("_last").alias("last_purchase"),
        F.col("_first").alias("first_purchase"),
    )
    return joined.select(
        "customer_id", "name", "business_type", "segment", "purchase_frequency",
        F.col("profile_avg_ticket").cast("double").alias("profile_avg_ticket"),
        "favorite_flavor", "location", summary.alias("summary"),
    )


def sales_line_detail(tickets: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
                      weather: DataFrame, limit: int | None = None) -> DataFrame:
    """One wide row per distinct line whose ticket, customer, product and day's weather all exist.

    Lines and tickets are joined on ticket_id. Products and weather are fixed-size and
    broadcast. ``limit`` keeps the first rows by key for a preview; the default
    returns every matching line.
    """
    t = distinct_tickets(tickets, ["ticket_id", "ts", "customer_id", "total", "payment_method"])
    c = customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("segment").alias("customer_segment"),
        F.col("business_type").alias("customer_business_type"),
        F.col("location").alias("customer_location"),
    )
    p = F.broadcast(products.select("product_id", "category", "list_price", "ingredients"))
    w = F.broadcast(weather.select(F.col("date").alias("_weather_date"), "temperature", "precipitation", "holiday"))
    joined = (
        distinct_lines(lines)
        .join(t, "ticket_id", "inner")
        .join(p, "product_id", "inner")
        .join(w, F.to_date(F.col("ts")) == F.col("_weather_date"), "inner")
        .join(c, "customer_id", "inner")
    )
    out = joined.select(
        "ticket_id", "ts", F.col("total").cast("double").alias("total"), "payment_method",
        "customer_name", "customer_segment", "customer_business_type", "customer_location",
        "product_id", "flavor_id", "quantity", F.col("unit_price").cast("double").alias("unit_price"), "channel",
        "category", F.col("list_price").cast("double").alias("list_price"), "ingredients",
        F.col("temperature").cast("double").alias("temperature"),
        F.col("precipitation").cast("double").alias("precipitation"),
        "holiday",
    )
    if limit is not None:
        out = out.orderBy("ticket_id", "product_id", "flavor_id").limit(limit)
    return out
