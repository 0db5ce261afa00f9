"""Declared schemas of the six raw tables, in the source's column order."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MEASURE = DecimalType(5, 2)

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("category", StringType()),
    StructField("unit_cost", MONEY),
    StructField("list_price", MONEY),
    StructField("ingredients", StringType()),
])

CUSTOMERS = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("business_type", StringType()),
    StructField("segment", StringType()),
    StructField("purchase_frequency", StringType()),
    StructField("profile_avg_ticket", MONEY),
    StructField("favorite_flavor", StringType()),
    StructField("location", StringType()),
])

TICKETS = StructType([
    StructField("ticket_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("customer_id", LongType()),
    StructField("payment_method", StringType()),
    StructField("total", MONEY),
])

TICKET_LINES = StructType([
    StructField("ticket_id", LongType()),
    StructField("product_id", LongType()),
    StructField("flavor_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", MONEY),
    StructField("channel", StringType()),
])

SHIFTS = StructType([
    StructField("date", DateType()),
    StructField("shift", StringType()),
    StructField("employees", IntegerType()),
    StructField("payment_method", StringType()),
    StructField("hourly_cost", MONEY),
])

WEATHER = StructType([
    StructField("date", DateType()),
    StructField("temperature", MEASURE),
    StructField("precipitation", MEASURE),
    StructField("holiday", StringType()),
])

SOURCE_SCHEMAS: dict[str, StructType] = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "tickets": TICKETS,
    "ticket_lines": TICKET_LINES,
    "shifts": SHIFTS,
    "weather": WEATHER,
}

# Primary keys of the raw tables.
PRIMARY_KEYS: dict[str, list[str]] = {
    "products": ["product_id"],
    "customers": ["customer_id"],
    "tickets": ["ticket_id"],
    "ticket_lines": ["ticket_id", "product_id", "flavor_id"],
    "shifts": ["date", "shift"],
    "weather": ["date"],
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("tickets", "customer_id", "customers", "customer_id"),
    ("ticket_lines", "ticket_id", "tickets", "ticket_id"),
    ("ticket_lines", "product_id", "products", "product_id"),
]

# Load order: parents before children.
LOAD_ORDER = ["products", "customers", "shifts", "weather", "tickets", "ticket_lines"]
