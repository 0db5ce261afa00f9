"""Point-of-sale analytics for an ice-cream shop, built on Spark DataFrames.

The package turns six raw tables (products, customers, tickets, ticket_lines,
shifts, weather) into enriched silver tables, KPI marts, a monthly sales
forecast with a daily production plan, and parameterised dashboard queries.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
each query as a whole.
"""

from scoopline.sources.tables import ShopTables, load_tables

__all__ = ["ShopTables", "load_tables"]
