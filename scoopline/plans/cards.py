"""Dashboard cards served from the tables that the refresh jobs stored, without reading raw tickets."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from scoopline.operators import dashboard as D
from scoopline.operators.forecast import MIN_MONTHS
from scoopline.operators.union import long_form
from scoopline.plans.refresh import forecast_refresh_tables_of, refresh_tables
from scoopline.sources.files import read_mart

# Card, the stored table it reads and the kind of rows it needs of it.
CARDS = {
    "week_revenue": (D.week_revenue, "gold/period_sales_mart", "semanal"),
    "week_avg_ticket": (D.week_avg_ticket, "gold/period_sales_mart", "semanal"),
    "week_tickets": (D.week_tickets, "gold/period_sales_mart", "semanal"),
    "monthly_tickets": (D.monthly_tickets, "gold/period_sales_mart", "mensual"),
    "monthly_revenue": (D.monthly_revenue, "gold/period_sales_mart", "mensual"),
    "customer_count": (D.customer_count, "silver/customer_profiles", None),
    "spend_by_business_type": (D.spend_by_business_type, "silver/customer_profiles", None),
    "customers_by_segment": (D.customers_by_segment, "silver/customer_profiles", None),
    "segment_revenue": (D.segment_revenue, "gold/segment_performance", None),
    "wholesale_best_sellers": (D.wholesale_best_sellers, "gold/wholesale_mart", "por_producto"),
    "wholesale_avg_quantity": (D.wholesale_avg_quantity, "gold/wholesale_mart", "por_producto"),
    "wholesale_margin": (D.wholesale_margin, "gold/wholesale_mart", "por_producto"),
    "segment_basket": (D.segment_basket, "gold/ticket_composition_mart", None),
    "basket_summary_card": (D.basket_summary_card, "gold/ticket_composition_mart", None),
    "basket_distribution_card": (D.basket_distribution_card, "gold/ticket_composition_mart", None),
    "category_revenue": (D.category_revenue, "gold/product_performance", None),
    "product_profitability": (D.product_profitability, "gold/product_performance", None),
    "popular_products": (D.popular_products, "gold/product_performance", None),
    "shift_workload": (D.shift_workload, "gold/shift_staffing", None),
    "shift_headcount": (D.shift_headcount, "gold/shift_staffing", None),
    "avg_tickets_by_hour": (D.avg_tickets_by_hour, "gold/hourly_traffic", None),
    "payment_by_weekday": (D.payment_by_weekday, "silver/enriched_sales", None),
    "payment_transactions": (D.payment_transactions, "gold/payment_mix", None),
    "payment_fees": (D.payment_fees, "gold/payment_mix", None),
    "flavor_profitability": (D.flavor_profitability, "silver/product_catalog", None),
    "category_margin": (D.category_margin, "silver/product_catalog", None),
    "forecast_card": (D.forecast_card, "forecast/monthly_sales_forecast", None),
    "peak_forecast_tickets": (D.peak_forecast_tickets, "forecast/monthly_sales_forecast", None),
    "next_month_revenue": (D.next_month_revenue, "forecast/monthly_sales_forecast", None),
    "production_card": (D.production_card, "forecast/production_plan", None),
    "production_today": (D.production_today, "forecast/production_plan", None),
    "production_by_flavor": (D.production_by_flavor, "forecast/production_plan", None),
}


def stored_card(spark: SparkSession, lake_dir: str, name: str, **filters) -> DataFrame:
    """The card ``name`` over the tables stored under ``lake_dir``; ``filters`` are the card's own parameters."""
    card, table, kind = CARDS[name]
    return card(read_mart(spark, f"{lake_dir}/{table}", kind), **filters)


# The columns that name a card's rows; cards not listed have a single row.
CARD_KEYS = {
    "monthly_tickets": ["year_text", "month"],
    "monthly_revenue": ["year", "month"],
    "spend_by_business_type": ["business_type"],
    "customers_by_segment": ["segment"],
    "segment_revenue": ["segment"],
    "wholesale_best_sellers": ["flavor", "category"],
    "wholesale_avg_quantity": ["product_id"],
    "wholesale_margin": ["flavor", "category"],
    "segment_basket": ["segment"],
    "basket_summary_card": ["kind"],
    "basket_distribution_card": ["kind", "lines"],
    "category_revenue": ["category"],
    "product_profitability": ["product_id"],
    "popular_products": ["product_id"],
    "shift_workload": ["shift"],
    "shift_headcount": ["shift"],
    "avg_tickets_by_hour": ["hour"],
    "payment_by_weekday": ["payment_method", "weekday"],
    "payment_transactions": ["payment_method"],
    "payment_fees": ["payment_method"],
    "flavor_profitability": ["flavor"],
    "category_margin": ["category"],
    "forecast_card": ["month_name"],
    "production_card": ["flavor", "category"],
    "production_today": ["flavor", "category"],
    "production_by_flavor": ["flavor"],
}


def store_dashboard_tables(spark: SparkSession, source_dir: str, lake_dir: str) -> None:
    """Run both refreshes, the forecast only if the history is long enough for one."""
    stored = refresh_tables(spark, source_dir, lake_dir)
    months = stored["period_sales_mart"].where("kind = 'mensual'").count()
    if months >= MIN_MONTHS and not stored["product_performance"].isEmpty():
        forecast_refresh_tables_of(stored, lake_dir)


def dashboard_snapshot(spark: SparkSession, lake_dir: str, period: str = D.DEFAULT_WEEK, year: int | None = None,
                       segment: str | None = None, shift: str | None = None) -> DataFrame:
    """All cards in one long table, from the stored tables alone: ``card``, ``item``, ``field``, ``number``, ``text``.

    Each filter goes to every card that has it, except that the next month's
    revenue stays the next month's. Other filters need no new refresh. Cards whose
    table was never stored, such as a forecast without enough history, have no rows.
    """
    filters = {"period": period, "year": year, "segment": segment, "shift": shift}
    cards = {}
    for name, (card, _, _) in CARDS.items():
        own = {} if name == "next_month_revenue" else {p: filters[p] for p in inspect.signature(card).parameters if p in filters}
        try:
            cards[name] = stored_card(spark, lake_dir, name, **own)
        except FileNotFoundError:
            continue
    return long_form(cards, {name: CARD_KEYS.get(name, []) for name in cards}, "card")
