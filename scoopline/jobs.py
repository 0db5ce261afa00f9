"""Ready-to-run queries: each takes a session and the folder of the six raw tables.

Every function reads ``<source_dir>/<table>.parquet`` with the declared schemas
and returns a DataFrame. The plain queries are lazy; the forecasts and the jobs
that write tables run when called. The functions compose the operators in ``scoopline.operators`` and are what a
scheduler or notebook calls. Jobs that write tables live in
``scoopline.plans`` and ``scoopline.streaming``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopline.functions.calendar import in_week, in_year

from scoopline.operators import associations as A
from scoopline.operators import baskets as B
from scoopline.operators import calendar as C
from scoopline.operators import dashboard as D
from scoopline.operators import demand as N
from scoopline.operators import forecast as M
from scoopline.operators import habits as H
from scoopline.operators import planning as G
from scoopline.operators import products as P
from scoopline.operators import quality as Q
from scoopline.operators import reconciliation as X
from scoopline.operators import sales as S
from scoopline.operators import silver as V
from scoopline.operators import staffing as O
from scoopline.plans import cards as K
from scoopline.plans import refresh as R
from scoopline.plans import upsert as U
from scoopline.session import is_folder, new_run_dir, shared_dir
from scoopline.sources.tables import ShopTables, distinct_tickets, load_tables
from scoopline.streaming import daily_revenue as DR
from scoopline.streaming import ingest as I


# Silver tables.

def _enriched(t: ShopTables) -> DataFrame:
    return V.enriched_sales(t.tickets, t.ticket_lines, t.customers, t.weather)


def enriched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One enriched row per ticket: calendar parts, customer, weather and line count."""
    return _enriched(load_tables(spark, source_dir))


def product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog with flavor, unit margin and margin ratio."""
    return V.product_catalog(load_tables(spark, source_dir).products)


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with a purchase summary."""
    t = load_tables(spark, source_dir)
    return V.customer_profiles(t.customers, t.tickets)


def sales_line_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fully matched sale line joined to ticket, customer, product and weather."""
    t = load_tables(spark, source_dir)
    return V.sales_line_detail(t.tickets, t.ticket_lines, t.customers, t.products, t.weather)


# Sales marts.

def _calendar(t: ShopTables) -> DataFrame:
    """Distinct tickets with calendar parts: the enriched rows without the customer and weather joins."""
    return V.ticket_calendar(t.tickets)


def _monthly(t: ShopTables) -> DataFrame:
    return S.monthly_sales(_calendar(t))


def _weekly(t: ShopTables) -> DataFrame:
    return S.weekly_sales(_calendar(t))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, tickets, mean ticket and distinct customers per month."""
    return _monthly(load_tables(spark, source_dir))


def weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly measures per calendar year and ISO week."""
    return _weekly(load_tables(spark, source_dir))


def period_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and weekly rows stacked under a kind tag."""
    t = load_tables(spark, source_dir)
    e = _calendar(t)
    return S.period_sales_mart(S.monthly_sales(e), S.weekly_sales(e))


def _traffic(t: ShopTables) -> DataFrame:
    return S.hourly_traffic(_calendar(t))


def hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per hour and weekday with a traffic label."""
    return _traffic(load_tables(spark, source_dir))


def _segments(t: ShopTables) -> DataFrame:
    return S.segment_performance(distinct_tickets(t.tickets, ["customer_id", "total"]), t.customers)


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, share and profile figures per customer segment."""
    return _segments(load_tables(spark, source_dir))


def _mix(t: ShopTables) -> DataFrame:
    return S.payment_mix(_calendar(t))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount, transactions, shares and fee cost per payment method."""
    return _mix(load_tables(spark, source_dir))


def daily_sales_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and tickets beside the day's weather and holiday."""
    t = load_tables(spark, source_dir)
    return S.daily_sales_weather(t.tickets, t.weather)


def approx_monthly_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct customers per month."""
    return S.approx_monthly_unique_customers(_calendar(load_tables(spark, source_dir)))


def flavor_temperature_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flavor demand per temperature band and rain, per selling day."""
    t = load_tables(spark, source_dir)
    return N.flavor_temperature_response(t.tickets, t.ticket_lines, t.weather)


def channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, units, lines and share per sales channel."""
    t = load_tables(spark, source_dir)
    return N.channel_mix(t.tickets, t.ticket_lines)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning customers and their spend per month of first purchase and later month."""
    return N.customer_retention(load_tables(spark, source_dir).tickets)


def demand_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What warmth, rain, holidays and weekdays add to or take from a day's tickets."""
    t = load_tables(spark, source_dir)
    return N.demand_drivers(t.tickets, t.weather)


def actual_customer_habits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real favorite flavor, purchase frequency and mean ticket of every customer beside the declared ones."""
    t = load_tables(spark, source_dir)
    return H.actual_customer_habits(t.customers, t.tickets, t.ticket_lines, t.products)


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since each customer's last purchase, with purchases, spend and a recency band."""
    t = load_tables(spark, source_dir)
    return N.customer_recency(t.tickets, t.customers)


# Product and wholesale marts.

def _performance(t: ShopTables) -> DataFrame:
    return P.product_performance(t.ticket_lines, t.products)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost, margin, units and tickets per product, ranked by revenue."""
    return _performance(load_tables(spark, source_dir))


def _wholesale_products(t: ShopTables) -> DataFrame:
    return P.wholesale_products(t.ticket_lines, t.products)


def wholesale_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wholesale units, revenue and margin per product, ranked by units."""
    return _wholesale_products(load_tables(spark, source_dir))


def wholesale_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 100 customers by spend over tickets with a wholesale line."""
    t = load_tables(spark, source_dir)
    return P.wholesale_customers(t.ticket_lines, t.tickets, t.customers)


def wholesale_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wholesale product and customer rows stacked under a kind tag."""
    t = load_tables(spark, source_dir)
    return P.wholesale_mart(_wholesale_products(t), P.wholesale_customers(t.ticket_lines, t.tickets, t.customers))


# Staffing.

def _staffing(t: ShopTables) -> DataFrame:
    return O.shift_staffing(t.shifts, _calendar(t))


def shift_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours, labor cost and ticket load per date and shift."""
    return _staffing(load_tables(spark, source_dir))


def monthly_labor_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff cost per month against that month's revenue."""
    t = load_tables(spark, source_dir)
    e = _calendar(t)
    return O.monthly_labor_cost(O.shift_staffing(t.shifts, e), S.monthly_sales(e))


# Baskets and ticket checks.

def _basket(t: ShopTables) -> DataFrame:
    return B.baskets(t.ticket_lines, t.tickets)


def basket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row basket size and ticket value summary."""
    return B.basket_summary(_basket(load_tables(spark, source_dir)))


def basket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets per line count."""
    return B.basket_distribution(_basket(load_tables(spark, source_dir)))


def basket_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket means per customer segment."""
    t = load_tables(spark, source_dir)
    return B.basket_by_segment(_basket(t), t.customers)


def _composition(t: ShopTables) -> DataFrame:
    b = _basket(t)
    return B.ticket_composition_mart(B.basket_summary(b), B.basket_distribution(b), B.basket_by_segment(b, t.customers))


def ticket_composition_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket summary, distribution and per-segment rows stacked under a kind tag."""
    return _composition(load_tables(spark, source_dir))


def product_association_rules(spark: SparkSession, source_dir: str, min_support: float = A.MIN_SUPPORT,
                              min_confidence: float = A.MIN_CONFIDENCE) -> DataFrame:
    """Which products are bought together, as rules with support, confidence and lift."""
    t = load_tables(spark, source_dir)
    return A.association_rules(A.product_baskets(t.ticket_lines, t.products), min_support, min_confidence)


def approx_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles of basket totals."""
    return B.approx_basket_quantiles(_basket(load_tables(spark, source_dir)))


def ticket_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket totals recomputed from lines."""
    return B.ticket_totals(load_tables(spark, source_dir).ticket_lines)


def ticket_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets whose header total disagrees with their lines."""
    t = load_tables(spark, source_dir)
    return B.ticket_total_mismatches(t.tickets, t.ticket_lines)


# Calendar.

def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of the sale period."""
    return C.date_spine(load_tables(spark, source_dir).tickets)


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday name of every day of the sale period."""
    return C.holiday_calendar(load_tables(spark, source_dir).tickets)


def holiday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily revenue and tickets per holiday."""
    return C.holiday_sales(load_tables(spark, source_dir).tickets)


def weather_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale dates without usable weather."""
    t = load_tables(spark, source_dir)
    return C.weather_coverage(t.tickets, t.weather)


# Data quality.

def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw table and in total."""
    return Q.table_census(load_tables(spark, source_dir).as_dict())


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or null-bearing key values of the sale lines."""
    return Q.key_violations(load_tables(spark, source_dir).ticket_lines)


def late_ticket_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets that arrived after later-sold tickets, with the lateness in hours."""
    return Q.late_tickets(load_tables(spark, source_dir).tickets)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and tickets whose references match nothing."""
    t = load_tables(spark, source_dir)
    return Q.orphan_rows(t.ticket_lines, t.tickets, t.products, t.customers)


# Forecast and production plan.

def _features(t: ShopTables) -> DataFrame:
    return M.materialized_features(_monthly(t))


def forecast_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time index, seasonality and lags per month."""
    return _features(load_tables(spark, source_dir))


def sales_model_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the revenue and ticket models."""
    return M.fit_sales_models(_features(load_tables(spark, source_dir)))


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-sample R^2 of both models."""
    f = _features(load_tables(spark, source_dir))
    return M.model_scores(f)


def _forecast(t: ShopTables) -> DataFrame:
    return M.forecast_sales(_monthly(t))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month recursive forecast of revenue and tickets."""
    return _forecast(load_tables(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast's errors over months already past, against repeating last year's month."""
    return M.forecast_backtest(_monthly(load_tables(spark, source_dir)))


def segment_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast per customer segment's monthly series."""
    t = load_tables(spark, source_dir)
    monthly = S.segment_stats(_calendar(t).where(F.col("ts").isNotNull()), t.customers, ["year", "month"])
    return M.forecast_sales(monthly, keys=["segment"])


def product_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast per product's monthly series."""
    t = load_tables(spark, source_dir)
    monthly = M.product_monthly_sales(t.ticket_lines, t.tickets, V.product_catalog(t.products))
    return M.forecast_sales(monthly, keys=["product_id"])


def _plan(t: ShopTables) -> DataFrame:
    return M.production_plan(_performance(t), _forecast(t), B.basket_summary(_basket(t)))


def production_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested daily units per product for the first forecast month."""
    return _plan(load_tables(spark, source_dir))


def top_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the most suggested daily units."""
    return M.top_production(_plan(load_tables(spark, source_dir)))


def ingredient_requirements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredients of next month's production plan, with the units each goes into."""
    t = load_tables(spark, source_dir)
    return G.ingredient_requirements(_plan(t), t.products)


def _hours_sold(t: ShopTables) -> DataFrame:
    """Sales per date and hour, stored once because the plans read these few rows several times."""
    shared_dir(t.tickets.sparkSession)
    return S.hour_sums(_calendar(t)).checkpoint()


def weekly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three forecast months per week."""
    t = load_tables(spark, source_dir)
    return G.weekly_sales_forecast(_forecast(t), _hours_sold(t))


def staffing_plan(spark: SparkSession, source_dir: str, min_employees: int = G.MIN_EMPLOYEES) -> DataFrame:
    """Employees and labor cost per date and shift of the next month."""
    t = load_tables(spark, source_dir)
    return G.staffing_plan(_forecast(t), _hours_sold(t), t.shifts, min_employees)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each mart's revenue differs from the tickets' revenue; distinct tickets are stored once for all marts."""
    t = load_tables(spark, source_dir)
    shared_dir(spark)
    tickets = _calendar(t).checkpoint()
    causes = X.revenue_causes(tickets, t.ticket_lines, t.customers, t.products).checkpoint()
    return X.revenue_reconciliation(causes, {
        "monthly_sales": S.monthly_sales(tickets), "weekly_sales": S.weekly_sales(tickets),
        "hourly_traffic": S.hourly_traffic(tickets), "segment_performance": S.segment_performance(tickets, t.customers),
        "payment_mix": S.payment_mix(tickets), "product_performance": _performance(t)})


# Dashboard cards. Copies of a ticket share its time, so tickets are chosen by time before copies are removed.

def _sold(t: ShopTables, when: Column) -> ShopTables:
    return replace(t, tickets=t.tickets.where(when))


def _one_week(spark: SparkSession, source_dir: str, period: str) -> DataFrame:
    return _weekly(_sold(load_tables(spark, source_dir), in_week(F.col("ts"), period)))


def _months(spark: SparkSession, source_dir: str, year: int | None) -> DataFrame:
    t = load_tables(spark, source_dir)
    return _monthly(t if year is None else _sold(t, in_year(F.col("ts"), year)))


def week_revenue(spark: SparkSession, source_dir: str, period: str = D.DEFAULT_WEEK) -> DataFrame:
    """Revenue of one week."""
    return D.week_revenue(_one_week(spark, source_dir, period), period)


def week_avg_ticket(spark: SparkSession, source_dir: str, period: str = D.DEFAULT_WEEK) -> DataFrame:
    """Average ticket of one week."""
    return D.week_avg_ticket(_one_week(spark, source_dir, period), period)


def week_tickets(spark: SparkSession, source_dir: str, period: str = D.DEFAULT_WEEK) -> DataFrame:
    """Tickets of one week."""
    return D.week_tickets(_one_week(spark, source_dir, period), period)


def _profiles(t: ShopTables) -> DataFrame:
    return V.customer_profiles(t.customers, t.tickets)


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of customer profiles."""
    return D.customer_count(_profiles(load_tables(spark, source_dir)))


def segment_revenue(spark: SparkSession, source_dir: str, segment: str | None = None) -> DataFrame:
    """Revenue per segment."""
    return D.segment_revenue(_segments(load_tables(spark, source_dir)), segment)


def spend_by_business_type(spark: SparkSession, source_dir: str, segment: str | None = None) -> DataFrame:
    """Customer spend per business type."""
    return D.spend_by_business_type(_profiles(load_tables(spark, source_dir)), segment)


def customers_by_segment(spark: SparkSession, source_dir: str, segment: str | None = None) -> DataFrame:
    """Customers per segment."""
    return D.customers_by_segment(_profiles(load_tables(spark, source_dir)), segment)


def wholesale_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wholesale best sellers."""
    return D.wholesale_best_sellers(_wholesale_products(load_tables(spark, source_dir)))


def segment_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket means per segment, from the composition mart."""
    return D.segment_basket(_composition(load_tables(spark, source_dir)))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product revenue per category."""
    return D.category_revenue(_performance(load_tables(spark, source_dir)))


def monthly_tickets(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Tickets per month."""
    return D.monthly_tickets(_months(spark, source_dir, year), year)


def shift_workload(spark: SparkSession, source_dir: str, shift: str | None = None) -> DataFrame:
    """Mean tickets, staff and tickets per employee by shift."""
    return D.shift_workload(_staffing(load_tables(spark, source_dir)), shift)


def monthly_revenue(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Revenue per month and year."""
    return D.monthly_revenue(_months(spark, source_dir, year), year)


def avg_tickets_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per selling day by hour."""
    return D.avg_tickets_by_hour(_traffic(load_tables(spark, source_dir)))


def shift_headcount(spark: SparkSession, source_dir: str, shift: str | None = None) -> DataFrame:
    """Mean staff per shift."""
    return D.shift_headcount(_staffing(load_tables(spark, source_dir)), shift)


def wholesale_avg_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean wholesale quantity per product."""
    return D.wholesale_avg_quantity(_wholesale_products(load_tables(spark, source_dir)))


def wholesale_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wholesale margin per product."""
    return D.wholesale_margin(_wholesale_products(load_tables(spark, source_dir)))


def payment_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and tickets per payment method and weekday."""
    return D.payment_by_weekday(_calendar(load_tables(spark, source_dir)))


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin ratio per sold product."""
    return D.product_profitability(_performance(load_tables(spark, source_dir)))


def flavor_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean margin ratio per flavor."""
    return D.flavor_profitability(V.product_catalog(load_tables(spark, source_dir).products))


def category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean margin and margin ratio per category."""
    return D.category_margin(V.product_catalog(load_tables(spark, source_dir).products))


def popular_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per sold product."""
    return D.popular_products(_performance(load_tables(spark, source_dir)))


def basket_summary_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """The basket summary row of the composition mart."""
    return D.basket_summary_card(_composition(load_tables(spark, source_dir)))


def basket_distribution_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distribution rows of the composition mart."""
    return D.basket_distribution_card(_composition(load_tables(spark, source_dir)))


def payment_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions per payment method."""
    return D.payment_transactions(_mix(load_tables(spark, source_dir)))


def payment_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fees per payment method."""
    return D.payment_fees(_mix(load_tables(spark, source_dir)))


def forecast_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast months."""
    return D.forecast_card(_forecast(load_tables(spark, source_dir)))


def production_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """The production plan."""
    return D.production_card(_plan(load_tables(spark, source_dir)))


def peak_forecast_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest forecast ticket count."""
    return D.peak_forecast_tickets(_forecast(load_tables(spark, source_dir)))


def next_month_revenue(spark: SparkSession, source_dir: str, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """Revenue of one forecast month."""
    return D.next_month_revenue(_forecast(load_tables(spark, source_dir)), year, month)


def production_today(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production plan in sales-rank order."""
    return D.production_today(_plan(load_tables(spark, source_dir)))


def production_by_flavor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested units per flavor."""
    return D.production_by_flavor(_plan(load_tables(spark, source_dir)))


# Jobs that write tables. They keep one lake inside the shared folder the session
# names in spark.checkpoint.dir; every run replaces the tables it writes there.

def _lake(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/lake"


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six raw tables and report rows per table."""
    return R.bronze_load(spark, source_dir, _lake(spark))


def etl_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver tables and gold marts and report rows per table."""
    return R.etl_refresh(spark, source_dir, _lake(spark))


def standardized_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customers with official labels, set those with unknown labels aside, and return all."""
    return R.standardize_customers(spark, source_dir, _lake(spark))


def forecast_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the forecast and the production plan and report their rows."""
    return R.forecast_refresh(spark, source_dir, _lake(spark))


def mart_document_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export silver, gold and forecast tables as JSON documents and report documents per table."""
    return R.mart_document_export(spark, source_dir, _lake(spark))


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine key violations and count them per table and rule."""
    return R.constraint_check(spark, source_dir, _lake(spark))


def dashboard_snapshot(spark: SparkSession, source_dir: str, period: str = D.DEFAULT_WEEK, year: int | None = None,
                       segment: str | None = None, shift: str | None = None) -> DataFrame:
    """Store the tables of both refreshes and answer all dashboard cards from them, in one long table."""
    lake = new_run_dir(spark, "dashboard")
    K.store_dashboard_tables(spark, source_dir, lake)
    return K.dashboard_snapshot(spark, lake, period, year, segment, shift)


def sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the tickets in arrival batches, then re-send the first batch, and return the merged table.

    The split point is the median ticket id (an approximate quantile, one
    number on the driver); the re-sent batch must leave the table unchanged.
    """
    t = load_tables(spark, source_dir)
    target = f"{new_run_dir(spark, 'upsert')}/enriched_sales"
    split = t.tickets.approxQuantile("ticket_id", [0.5], 0.01)
    first = t.tickets.where(F.col("ticket_id") <= F.lit(split[0])) if split else t.tickets
    rest = t.tickets.where(F.col("ticket_id") > F.lit(split[0])) if split else t.tickets.limit(0)
    for batch in (first, rest, first):
        U.merge_tickets(spark, batch, t.ticket_lines, t.customers, t.weather, target)
    return U.read_merged(spark, target)


def _stream_input(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str | None]:
    """Folder to stream ``table`` from and the file name to look for, if the table is a single file."""
    name = f"{table}.parquet"
    return (f"{source_dir}/{name}", None) if is_folder(spark, f"{source_dir}/{name}") else (source_dir, name)


def streaming_ticket_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream tickets and lines into the enriched table until all input is consumed; return the table."""
    t = load_tables(spark, source_dir)
    state = new_run_dir(spark, "ingest")
    tickets_dir, ticket_files = _stream_input(spark, source_dir, "tickets")
    lines_dir, line_files = _stream_input(spark, source_dir, "ticket_lines")
    query = I.start_ticket_ingest(spark, tickets_dir, lines_dir, t.customers, t.weather, state,
                                  ticket_files=ticket_files, line_files=line_files)
    query.awaitTermination()
    return I.read_ingested(spark, state)


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream tickets into per-date revenue until all input is consumed; return the daily table."""
    state = new_run_dir(spark, "daily")
    tickets_dir, ticket_files = _stream_input(spark, source_dir, "tickets")
    query = DR.start_daily_revenue(spark, tickets_dir, state, file_pattern=ticket_files)
    query.awaitTermination()
    return DR.read_daily_revenue(spark, state)
