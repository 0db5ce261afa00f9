"""Basket composition marts and ticket total checks over the sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoopline.functions.money import money, money_sum
from scoopline.functions.rounding import round_half_even
from scoopline.operators.union import tagged_union
from scoopline.sources.tables import distinct_lines, distinct_tickets


def baskets(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """One basket per ticket_id that has lines: distinct lines, units and the ticket's total.

    The per-ticket aggregate and the tickets are both hash-partitioned on
    ticket_id, so the left join to the ticket needs no further shuffle. A
    ticket_id missing from tickets still forms a basket, with a null total.
    """
    per_ticket = distinct_lines(lines, ["quantity"]).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
    )
    t = distinct_tickets(tickets, ["ticket_id", "customer_id", "total"])
    return per_ticket.join(t, "ticket_id", "left").select(
        "ticket_id", "customer_id",
        F.col("lines").cast("long").alias("lines"),
        F.col("units").cast("long").alias("units"),
        "total",
    )


def basket_summary(basket: DataFrame) -> DataFrame:
    """One row: mean lines and units, mean, quartiles and maximum of the ticket totals.

    Quantiles are exact with linear interpolation. The totals are first
    counted per distinct amount in a shuffle on the amount, so the final
    quantile buffer holds each distinct amount once, however many baskets and
    tasks there are; null totals are ignored. The three quantiles come from one
    scalar subquery.
    """
    return summary_of_sums(basket_size_sums(basket), basket_total_counts(basket))


def basket_size_sums(basket: DataFrame) -> DataFrame:
    """Baskets, units, exact revenue and baskets with a total per line count. They add up over any split of the baskets."""
    return basket.groupBy("lines").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("units").alias("_units"),
        money_sum("total").alias("_sum"),
        F.count(money("total")).alias("_n"),
    )


def basket_total_counts(basket: DataFrame) -> DataFrame:
    """Baskets (``_f``) per distinct total (``_t``). They add up over any split of the baskets."""
    return basket.groupBy(money("total").alias("_t")).agg(F.count(F.lit(1)).alias("_f"))


def summary_of_sums(per_size: DataFrame, per_total: DataFrame) -> DataFrame:
    """:func:`basket_summary` from :func:`basket_size_sums` and :func:`basket_total_counts`."""
    sizes = per_size.agg(
        F.sum("baskets").alias("_baskets"),
        F.sum(F.col("lines") * F.col("baskets")).alias("_lines"),
        F.sum("_units").alias("_units"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
    )
    amount = F.col("_t").cast("double")
    ordered = per_total.select(F.struct(
        F.percentile(amount, [0.25, 0.5, 0.75], F.col("_f")).alias("q"), F.max(amount).alias("max")).alias("_o")).scalar()
    return sizes.withColumn("_o", ordered).select(
        "*", F.col("_o.q").alias("_q"), F.col("_o.max").alias("_max")).select(
        round_half_even(F.try_divide(F.col("_lines"), F.col("_baskets")), 2).alias("avg_lines"),
        round_half_even(F.try_divide(F.col("_units"), F.col("_baskets")), 2).alias("avg_units"),
        round_half_even(F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")), 2).alias("avg_ticket"),
        round_half_even(F.col("_q")[1], 2).alias("median_ticket"),
        round_half_even(F.col("_q")[0], 2).alias("p25_ticket"),
        round_half_even(F.col("_q")[2], 2).alias("p75_ticket"),
        round_half_even(F.col("_max"), 2).alias("max_ticket"),
    )


def approx_basket_quantiles(basket: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and median of basket totals from a bounded-memory sketch.

    ``percentile_approx`` returns observed totals whose rank error is at most
    1/accuracy of the count; 10000 keeps it well inside 1%.
    """
    q = F.percentile_approx(money("total").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return basket.where(F.col("total").isNotNull()).agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p25_ticket"), F.col("_q")[1].alias("median_ticket"), F.col("_q")[2].alias("p75_ticket"))


def basket_distribution(basket: DataFrame) -> DataFrame:
    """Baskets per line count with their share, mean ticket and mean units.

    Line counts are few, so the share window runs over a handful of rows.
    """
    return distribution_of_sizes(basket_size_sums(basket))


def distribution_of_sizes(per_size: DataFrame) -> DataFrame:
    """:func:`basket_distribution` from :func:`basket_size_sums`."""
    share = F.try_divide(F.col("baskets") * 100.0, F.sum("baskets").over(Window.partitionBy()).cast("double"))
    return per_size.select(
        "lines",
        F.col("baskets").cast("long").alias("baskets"),
        round_half_even(share, 2).alias("basket_share_pct"),
        round_half_even(F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")), 2).alias("avg_ticket"),
        round_half_even(F.col("_units") / F.col("baskets"), 2).alias("avg_units"),
    )


def basket_by_segment(basket: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean lines, units and ticket per basket for each customer segment.

    Baskets are first summed per customer, which collapses the hot walk-in
    account map-side; the customer join then has one row per customer on each
    side, and the segment aggregate combines those partials.
    """
    return segments_of_customers(customer_basket_sums(basket), customers)


def customer_basket_sums(basket: DataFrame) -> DataFrame:
    """Baskets, lines, units, exact revenue and baskets with a total per customer. They add up over any split of the baskets."""
    return basket.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_baskets"),
        F.sum("lines").alias("_lines"),
        F.sum("units").alias("_units"),
        money_sum("total").alias("_sum"),
        F.count(money("total")).alias("_n"),
    )


def segments_of_customers(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`basket_by_segment` from :func:`customer_basket_sums`."""
    seg = customers.where(F.col("segment").isNotNull()).select("customer_id", "segment")
    per_segment = per_customer.join(seg, "customer_id", "inner").groupBy("segment").agg(
        F.sum("_baskets").alias("_baskets"),
        F.sum("_lines").alias("_lines"),
        F.sum("_units").alias("_units"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
    )
    return per_segment.select(
        "segment",
        round_half_even(F.col("_lines") / F.col("_baskets"), 2).alias("avg_lines"),
        round_half_even(F.col("_units") / F.col("_baskets"), 2).alias("avg_units"),
        round_half_even(F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")), 2).alias("avg_ticket"),
    )


COMPOSITION_COLUMNS = [
    "kind", "lines", "segment", "avg_lines", "avg_units", "avg_ticket", "median_ticket", "p25_ticket",
    "p75_ticket", "max_ticket", "baskets", "basket_share_pct",
]


def ticket_composition_mart(summary: DataFrame, distribution: DataFrame, by_segment: DataFrame) -> DataFrame:
    """The summary ('resumen_global'), distribution ('distribucion_lineas') and segment ('por_segmento') rows."""
    parts = {"resumen_global": summary, "distribucion_lineas": distribution, "por_segmento": by_segment}
    return tagged_union(parts, COMPOSITION_COLUMNS)


def line_sums(lines: DataFrame) -> DataFrame:
    """Exact sum of price x quantity and the count of each ticket's distinct lines.

    Each line's value is price x quantity, exact in cents for decimal prices and
    whole quantities; a null operand adds 0.
    """
    return distinct_lines(lines, ["quantity", "unit_price"]).groupBy("ticket_id").agg(
        F.sum(F.coalesce(money("unit_price") * F.col("quantity"), F.lit(0))).alias("_exact_total"),
        F.count(F.lit(1)).alias("line_count"),
    )


def ticket_totals(lines: DataFrame) -> DataFrame:
    """Header total recomputed from each ticket's distinct lines, and its line count."""
    return line_sums(lines).select(
        "ticket_id",
        round_half_even(F.col("_exact_total").cast("double"), 2).alias("lines_total"),
        F.col("line_count").cast("long").alias("line_count"),
    )


def ticket_total_mismatches(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Tickets whose stored total is null or differs from the total of their lines.

    Both sides are keyed and partitioned by ticket_id; the comparison is exact
    on decimals.
    """
    totals = line_sums(lines)
    t = distinct_tickets(tickets, ["ticket_id", "total"])
    joined = t.join(totals, "ticket_id", "left")
    lines_total = F.coalesce(F.col("_exact_total"), F.lit(0))
    return joined.where(F.col("total").isNull() | (money("total") != lines_total)).select(
        "ticket_id",
        F.col("total").cast("double").alias("header_total"),
        round_half_even(lines_total.cast("double"), 2).alias("lines_total"),
        round_half_even((money("total") - lines_total).cast("double"), 2).alias("difference"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
    )
