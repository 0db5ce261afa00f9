"""Product and wholesale marts over the sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoopline.functions.money import money, money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.operators.silver import product_catalog
from scoopline.operators.union import tagged_union
from scoopline.sources.tables import distinct_lines, distinct_tickets

WHOLESALE_CHANNEL = "Mayoreo"


def product_sums(lines: DataFrame) -> DataFrame:
    """Per product over distinct lines: revenue, units, tickets and price sums.

    Lines are first counted per product, price and quantity, which are few, so
    exact amounts are worked out once for each of these instead of once a line. A
    null price or quantity adds 0 to the revenue. Tickets are counted from the
    distinct pairs of product and ticket, which carry no sums. All sums add up
    over any split of the tickets.
    """
    alike = distinct_lines(lines, ["quantity", "unit_price"]).groupBy("product_id", "unit_price", "quantity").agg(
        F.count(F.lit(1)).alias("_n"))
    price, quantity, n = money("unit_price"), F.col("quantity"), F.col("_n")
    amounts = alike.groupBy("product_id").agg(
        F.sum(F.coalesce(price * quantity * n, F.lit(0))).alias("_revenue"),
        F.sum(quantity * n).alias("_units"),
        F.sum(price * n).alias("_price_sum"),
        F.sum(F.when(price.isNotNull(), n).otherwise(0)).alias("_price_n"),
        F.sum(quantity * n).alias("_qty_sum"),
        F.sum(F.when(quantity.isNotNull(), n).otherwise(0)).alias("_qty_n"),
    )
    tickets = lines.select("product_id", "ticket_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("_tickets"))
    return amounts.unionByName(tickets, allowMissingColumns=True).groupBy("product_id").agg(
        *[F.sum(c).alias(c) for c in ("_revenue", "_units", "_tickets", "_price_sum", "_price_n", "_qty_sum", "_qty_n")])


def _catalogued(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Only catalogued products with a flavor and category; the catalog, of fixed size, is broadcast."""
    known = product_catalog(products).where(F.col("flavor").isNotNull() & F.col("category").isNotNull())
    return per_product.join(F.broadcast(known.select("product_id", "flavor", "category", "unit_cost")), "product_id", "inner")


def product_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, margin, units and tickets per sold product, ranked by revenue.

    Cost is unit_cost x units per product, the same as summing unit_cost x
    quantity over the lines, with a null cost or quantity adding 0. The rank
    window runs over one row per product.
    """
    return performance_of_products(product_sums(lines), products)


def performance_of_products(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`product_performance` from :func:`product_sums`."""
    t = _catalogued(per_product, products)
    revenue = F.col("_revenue")
    cost = F.coalesce(money("unit_cost") * F.col("_units"), F.lit(0))
    margin = revenue - cost
    rank = F.row_number().over(Window.orderBy(F.col("_revenue").desc(), F.col("product_id").asc()))
    rounded_margin = round_half_even(margin.cast("double"), 2)
    ratio = F.when(revenue != 0, round_half_even(rounded_margin / revenue.cast("double"), 4))
    return t.select(
        "product_id", "flavor", "category",
        rank.cast("int").alias("sales_rank"),
        round_half_even(revenue.cast("double"), 2).alias("revenue"),
        round_half_even(cost.cast("double"), 2).alias("total_cost"),
        rounded_margin.alias("gross_margin"),
        ratio.alias("margin_ratio"),
        F.col("_units").cast("long").alias("units"),
        F.col("_tickets").cast("long").alias("tickets"),
        round_half_even(F.try_divide(F.col("_price_sum").cast("double"), F.col("_price_n").cast("double")), 2).alias("avg_price"),
    )


def wholesale_products(lines: DataFrame, products: DataFrame, channel: str = WHOLESALE_CHANNEL) -> DataFrame:
    """Units, revenue, margin, tickets and mean quantity per product over wholesale lines, ranked by units.

    A line is wholesale when its channel equals ``channel`` exactly. The filter
    is pushed into the Parquet scan.
    """
    return wholesale_of_products(product_sums(lines.where(F.col("channel") == F.lit(channel))), products)


def wholesale_of_products(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`wholesale_products` from :func:`product_sums` over wholesale lines."""
    t = _catalogued(per_product, products)
    revenue = F.col("_revenue")
    margin = revenue - F.coalesce(money("unit_cost") * F.col("_units"), F.lit(0))
    rank = F.row_number().over(Window.orderBy(F.col("_units").desc_nulls_last(), F.col("product_id").asc()))
    return t.select(
        "product_id", "flavor", "category",
        F.col("_units").cast("long").alias("units"),
        round_half_even(revenue.cast("double"), 2).alias("revenue"),
        round_half_even(margin.cast("double"), 2).alias("gross_margin"),
        F.col("_tickets").cast("long").alias("tickets"),
        round_half_even(F.try_divide(F.col("_qty_sum").cast("double"), F.col("_qty_n").cast("double")), 2).alias("avg_quantity"),
        rank.cast("int").alias("rank"),
    )


def wholesale_customers(lines: DataFrame, tickets: DataFrame, customers: DataFrame, k: int = 100,
                        channel: str = WHOLESALE_CHANNEL) -> DataFrame:
    """Top ``k`` customers by whole-ticket spend over tickets with any wholesale line.

    The whole ticket total counts, retail lines included. Spend is aggregated
    per customer before the customer join, so the join is one row per customer
    on each side. The top-k is a global row_number filter, which Spark plans as
    a bounded take-ordered rather than a full sort.
    """
    return top_customers(wholesale_spend(lines, tickets, channel), customers, k)


def wholesale_spend(lines: DataFrame, tickets: DataFrame, channel: str = WHOLESALE_CHANNEL) -> DataFrame:
    """Per customer over tickets with any wholesale line: exact spend, tickets and tickets with a total.

    The sums add up over any split of the tickets.
    """
    wholesale_ids = lines.where(F.col("channel") == F.lit(channel)).select("ticket_id").distinct()
    wt = distinct_tickets(tickets, ["ticket_id", "customer_id", "total"]).join(wholesale_ids, "ticket_id", "left_semi")
    return wt.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        money_sum("total").alias("_sum"),
        F.count(F.lit(1)).alias("orders"),
        F.count(money("total")).alias("_n"),
    )


def top_customers(spend: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """:func:`wholesale_customers` from :func:`wholesale_spend`."""
    c = customers.where(
        F.col("name").isNotNull() & F.col("segment").isNotNull()
        & F.col("business_type").isNotNull() & F.col("purchase_frequency").isNotNull()
    ).select("customer_id", "name", "segment", "business_type", "purchase_frequency")
    ranked = spend.join(c, "customer_id", "inner").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("_sum").desc_nulls_last(), F.col("customer_id").asc()))
    )
    return ranked.where(F.col("rank") <= k).select(
        "customer_id", "name", "segment", "business_type", "purchase_frequency",
        round_half_even(F.col("_sum").cast("double"), 2).alias("total_spent"),
        F.col("orders").cast("long").alias("orders"),
        round_half_even(F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")), 2).alias("avg_ticket"),
        F.col("rank").cast("int").alias("rank"),
    )


WHOLESALE_MART_COLUMNS = [
    "kind", "rank", "product_id", "flavor", "category", "units", "revenue", "gross_margin", "tickets",
    "avg_quantity", "customer_id", "name", "segment", "business_type", "purchase_frequency", "total_spent",
    "orders", "avg_ticket",
]


def wholesale_mart(by_product: DataFrame, by_customer: DataFrame) -> DataFrame:
    """Wholesale product rows ('por_producto') and top customer rows ('por_cliente') in one table."""
    return tagged_union({"por_producto": by_product, "por_cliente": by_customer}, WHOLESALE_MART_COLUMNS)
