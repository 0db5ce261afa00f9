"""Why the revenue of a mart differs from the revenue of the tickets, cause by cause."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.functions.money import money, money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.operators.silver import product_catalog
from scoopline.sources.tables import distinct_lines

# Revenue column of each mart, and the causes that explain its difference.
MARTS = {
    "monthly_sales": ("total_sales", ["no_date"]),
    "weekly_sales": ("total_sales", ["no_date"]),
    "hourly_traffic": ("total_revenue", ["no_date"]),
    "segment_performance": ("total_revenue", ["no_segment"]),
    "payment_mix": ("amount", ["no_method"]),
    "product_performance": ("revenue", ["no_lines", "line_difference", "missing_ticket", "unknown_product"]),
}
_EXACT = "decimal(38,2)"


def revenue_causes(tickets: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row with the revenue of distinct ``tickets`` and the amount of every cause, negative where a mart lacks it.

    Lines are summed per ticket before they meet the tickets, and tickets per
    customer before they meet the customers, so no hot key enters a join.
    """
    known = product_catalog(products).where(F.col("flavor").isNotNull() & F.col("category").isNotNull()).select(
        "product_id", F.lit(True).alias("_known"))
    value = F.coalesce(money("unit_price") * F.col("quantity"), F.lit(0))
    per_ticket = distinct_lines(lines, ["quantity", "unit_price"]).join(F.broadcast(known), "product_id", "left").groupBy(
        "ticket_id").agg(F.sum(value).alias("_lines"), F.sum(F.when(F.col("_known").isNull(), value)).alias("_unknown"))
    total = F.coalesce(money("total"), F.lit(0))
    sold = tickets.select("ticket_id", "ts", "payment_method", total.alias("_total"), F.lit(True).alias("_ticket"))

    def added(when: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, amount)), F.lit(0)).cast(_EXACT)

    has_ticket, has_lines = F.col("_ticket").isNotNull(), F.col("_lines").isNotNull()
    sums = sold.join(per_ticket, "ticket_id", "full").agg(
        added(has_ticket, F.col("_total")).alias("tickets"),
        added(has_ticket & F.col("ts").isNull(), -F.col("_total")).alias("no_date"),
        added(has_ticket & F.col("payment_method").isNull(), -F.col("_total")).alias("no_method"),
        added(has_ticket & ~has_lines, -F.col("_total")).alias("no_lines"),
        added(has_ticket & has_lines, F.col("_lines") - F.col("_total")).alias("line_difference"),
        added(~has_ticket, F.col("_lines")).alias("missing_ticket"),
        added(F.col("_unknown").isNotNull(), -F.col("_unknown")).alias("unknown_product"))
    in_segment = customers.where(F.col("segment").isNotNull()).select("customer_id")
    left_out = tickets.groupBy("customer_id").agg(money_sum("total").alias("_sum")).join(in_segment, "customer_id", "left_anti")
    return sums.withColumn("no_segment", left_out.select(added(F.lit(True), -F.col("_sum"))).scalar())


def revenue_reconciliation(causes: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """``mart``, ``item`` and ``amount``: revenue of the tickets, of each mart, its causes and what they leave unexplained.

    ``causes`` comes from :func:`revenue_causes` and has one row; ``marts`` holds
    the marts of :data:`MARTS` to check, fresh or stored.
    """
    def checked(name: str) -> DataFrame:
        column, explained = MARTS[name]
        mart = marts[name].select(F.coalesce(F.sum(F.col(column).cast(_EXACT)), F.lit(0)).cast(_EXACT)).scalar()
        rest = reduce(lambda a, b: a - b, [F.col(c) for c in ["tickets", *explained]], F.col("mart"))
        items = {"tickets": F.col("tickets"), "mart": F.col("mart"), **{c: F.col(c) for c in explained}, "unexplained": rest}
        return causes.withColumn("mart", mart).select(F.lit(name).alias("mart"), F.inline(F.array(*[
            F.struct(F.lit(item).alias("item"), round_half_even(amount.cast("double"), 2).alias("amount"))
            for item, amount in items.items()])))

    return reduce(DataFrame.unionByName, [checked(name) for name in marts])
