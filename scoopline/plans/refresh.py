"""Full-refresh jobs. Each writes its tables under a lake folder and reports row counts.

Every table is replaced in full, so running a job twice on the same input
leaves identical tables. Row counts are read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scoopline.operators import baskets as B
from scoopline.operators import forecast as M
from scoopline.operators import labels as L
from scoopline.operators import products as P
from scoopline.operators import quality as Q
from scoopline.operators import sales as S
from scoopline.operators import silver as V
from scoopline.operators import staffing as O
from scoopline.operators.silver import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from scoopline.session import shared_dir
from scoopline.sources.jdbc import read_jdbc
from scoopline.sources.files import count_documents, current_version, read_csv, replace_table, write_documents
from scoopline.sources.schemas import LOAD_ORDER, SOURCE_SCHEMAS
from scoopline.sources.tables import ShopTables, distinct_tickets, load_tables, read_table

ETL_TABLES = ["enriched_sales", "product_catalog", "customer_profiles", "period_sales_mart", "hourly_traffic",
              "product_performance", "segment_performance", "payment_mix", "wholesale_mart", "shift_staffing",
              "ticket_composition_mart"]


def _written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return what was stored, whatever later runs write.

    The stored table is read with the written schema, so an empty table reads
    back as empty rather than failing schema inference.
    """
    return spark.read.schema(df.schema).parquet(replace_table(df, path, partition_by))


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def bronze_load(spark: SparkSession, source_dir: str, lake_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land the six raw tables unchanged, parents before children, and report rows per table.

    Each table is read with its declared schema and lower-case column names.
    Nothing is dropped, repaired or de-duplicated.
    """
    stored = {}
    for name in LOAD_ORDER:
        stored[name] = _written(spark, read_table(spark, source_dir, name, fmt), f"{lake_dir}/bronze/{name}")
    return _counts(stored)


# Tables read in parallel key ranges when extracting from a database.
RANGE_SPLIT_KEYS = {"tickets": "ticket_id", "ticket_lines": "ticket_id", "customers": "customer_id"}


def jdbc_extract(spark: SparkSession, url: str, properties: dict[str, str], lake_dir: str,
                 num_partitions: int = 32) -> DataFrame:
    """Land the six source tables from a relational database unchanged and report rows per table.

    The large tables are read as ``num_partitions`` parallel range reads on
    their first key column (see :func:`scoopline.sources.jdbc.read_jdbc`), the
    fixed-size ones in a single read. Column names are lower-cased and each
    table replaces earlier content under ``bronze/``.
    """
    stored = {}
    for name in LOAD_ORDER:
        df = read_jdbc(spark, url, name, properties, RANGE_SPLIT_KEYS.get(name), num_partitions)
        stored[name] = _written(spark, df, f"{lake_dir}/bronze/{name}")
    return _counts(stored)


def csv_load(spark: SparkSession, export_dir: str, lake_dir: str) -> DataFrame:
    """Land CSV exports of the six source tables, ``<export_dir>/<table>`` each, and report what arrived.

    Each table replaces earlier content under ``bronze/``, with every row and
    value as exported. Lines that don't fit the declared columns go to
    ``quarantine/csv/<table>`` as they stand. The files are parsed once, into a work
    table that both are taken from. Per table: rows loaded, lines set aside,
    values that aren't null, and characters in all texts.
    """
    report = []
    for name in LOAD_ORDER:
        schema = SOURCE_SCHEMAS[name]
        parsed = _written(spark, read_csv(spark, f"{export_dir}/{name}", schema, damaged="damaged_line"), f"{lake_dir}/work/csv/{name}")
        fits = F.col("damaged_line").isNull()
        table = _written(spark, parsed.where(fits).drop("damaged_line"), f"{lake_dir}/bronze/{name}")
        rejected = _written(spark, parsed.where(~fits).select("damaged_line"), f"{lake_dir}/quarantine/csv/{name}")
        texts = [F.length(f.name) for f in schema.fields if isinstance(f.dataType, StringType)]
        filled = reduce(add, [F.count(c) for c in table.columns])
        characters = reduce(add, [F.coalesce(F.sum(n), F.lit(0)) for n in texts], F.lit(0))
        report.append(table.agg(F.count(F.lit(1)).alias("row_count"), filled.alias("filled_values"),
                                characters.cast("long").alias("text_length"))
                      .select(F.lit(name).alias("table_name"), "row_count",
                              F.lit(rejected.count()).cast("long").alias("rejected_rows"), "filled_values", "text_length"))
    return reduce(DataFrame.unionByName, report)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The stored enriched table in its column order (it is partitioned by year)."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(current_version(spark, path)).select(*ENRICHED_COLUMNS)


def refresh_tables(spark: SparkSession, source_dir: str, lake_dir: str,
                   parallel_writes: int = 8) -> dict[str, DataFrame]:
    """Rebuild the three silver tables and eight gold marts from the raw tables.

    The enriched tickets are written once, partitioned by year and sorted by
    month and time inside each file (so Parquet statistics skip row groups for
    month or date filters), and the marts
    that need them read the stored table back instead of recomputing the joins.
    The per-ticket baskets are written once to a work folder for the three
    composition parts and the line counts of the enriched tickets. Writes that do not depend on each other run as
    concurrent Spark jobs, up to ``parallel_writes`` at a time: each one is
    submitted when the single table it reads (enriched tickets or baskets) is
    stored.
    """
    return refresh_tables_of(load_tables(spark, source_dir), lake_dir, parallel_writes)


def refresh_tables_of(t: ShopTables, lake_dir: str, parallel_writes: int = 8) -> dict[str, DataFrame]:
    """:func:`refresh_tables` from tables already at hand."""
    spark = t.tickets.sparkSession
    silver, gold, work = f"{lake_dir}/silver", f"{lake_dir}/gold", f"{lake_dir}/work"
    with ThreadPoolExecutor(max_workers=max(2, parallel_writes)) as pool:
        def write(df: DataFrame, path: str, partition_by: list[str] | None = None):
            return pool.submit(_written, spark, df, path, partition_by)

        def after(source, build, path: str):
            return pool.submit(lambda: _written(spark, build(source.result()), path))

        basket = write(B.baskets(t.ticket_lines, t.tickets), f"{work}/baskets")
        enriched = pool.submit(lambda: _written(
            spark, V.enrich_tickets(distinct_tickets(t.tickets), basket.result().select("ticket_id", F.col("lines").alias("line_count")),
                                    t.customers, t.weather)
            .sortWithinPartitions("year", "month", "ts"),
            f"{silver}/enriched_sales", ["year"]).select(*ENRICHED_COLUMNS))
        futures = {
            "enriched_sales": enriched,
            "product_catalog": write(V.product_catalog(t.products), f"{silver}/product_catalog"),
            "customer_profiles": after(enriched, lambda e: V.profiles_of_tickets(t.customers, e), f"{silver}/customer_profiles"),
            "product_performance": write(P.product_performance(t.ticket_lines, t.products), f"{gold}/product_performance"),
            "wholesale_mart": write(P.wholesale_mart(P.wholesale_products(t.ticket_lines, t.products),
                                                     P.wholesale_customers(t.ticket_lines, t.tickets, t.customers)),
                                    f"{gold}/wholesale_mart"),
            "period_sales_mart": after(enriched, lambda e: S.period_sales_mart(S.monthly_sales(e), S.weekly_sales(e)),
                                       f"{gold}/period_sales_mart"),
            "hourly_traffic": after(enriched, S.hourly_traffic, f"{gold}/hourly_traffic"),
            "segment_performance": after(enriched, lambda e: S.segment_performance(e, t.customers),
                                         f"{gold}/segment_performance"),
            "payment_mix": after(enriched, S.payment_mix, f"{gold}/payment_mix"),
            "shift_staffing": after(enriched, lambda e: O.shift_staffing(t.shifts, e), f"{gold}/shift_staffing"),
            "ticket_composition_mart": after(basket, lambda b: B.ticket_composition_mart(
                B.basket_summary(b), B.basket_distribution(b), B.basket_by_segment(b, t.customers)),
                f"{gold}/ticket_composition_mart"),
        }
        return {name: futures[name].result() for name in ETL_TABLES}


def etl_refresh(spark: SparkSession, source_dir: str, lake_dir: str) -> DataFrame:
    """Full ETL refresh of the silver tables and gold marts; rows per written table."""
    return _counts(refresh_tables(spark, source_dir, lake_dir))


def _write_forecast(monthly: DataFrame, performance: DataFrame, summary: DataFrame, lake_dir: str,
                    horizon: int) -> dict[str, DataFrame]:
    """Forecast the monthly series, plan the production, and store both.

    The plan is built from the checkpointed forecast, so the models are fitted
    once. Both are complete before anything is written.
    """
    spark = monthly.sparkSession
    shared_dir(spark)
    forecast = M.forecast_sales(monthly, horizon=horizon).checkpoint()
    plan = M.production_plan(performance, forecast, summary).checkpoint()
    return {
        "monthly_sales_forecast": _written(spark, forecast, f"{lake_dir}/forecast/monthly_sales_forecast"),
        "production_plan": _written(spark, plan, f"{lake_dir}/forecast/production_plan"),
    }


def forecast_refresh_tables(spark: SparkSession, source_dir: str, lake_dir: str,
                            horizon: int = M.HORIZON) -> dict[str, DataFrame]:
    """Fit the models, write the forecast and the production plan, and report their rows.

    Both results are computed and checkpointed before anything is written, so
    a short history or an empty product mart fails the job with no table
    touched.
    """
    t = load_tables(spark, source_dir)
    return _write_forecast(S.monthly_sales(V.ticket_calendar(t.tickets)), P.product_performance(t.ticket_lines, t.products),
                           B.basket_summary(B.baskets(t.ticket_lines, t.tickets)), lake_dir, horizon)


def forecast_refresh_tables_of(marts: dict[str, DataFrame], lake_dir: str, horizon: int = M.HORIZON) -> dict[str, DataFrame]:
    """:func:`forecast_refresh_tables` after :func:`refresh_tables`, from the ``marts`` it stored.

    They hold the monthly sales, product sums and basket summary that the forecast
    and the plan need, so tickets and lines aren't read again.
    """
    return _write_forecast(marts["period_sales_mart"].where("kind = 'mensual'"), marts["product_performance"],
                           marts["ticket_composition_mart"].where("kind = 'resumen_global'"), lake_dir, horizon)


def forecast_refresh(spark: SparkSession, source_dir: str, lake_dir: str, horizon: int = M.HORIZON) -> DataFrame:
    """Forecast refresh; rows per written table."""
    return _counts(forecast_refresh_tables(spark, source_dir, lake_dir, horizon))


def mart_document_export(spark: SparkSession, source_dir: str, lake_dir: str) -> DataFrame:
    """Export the silver tables, gold marts and forecast tables as JSON documents, one per row.

    The tables are refreshed from the raw data first; each is then written as
    JSON Lines into a folder named after it, with nested structs kept and null
    fields omitted. Documents of single tickets, about 500 bytes each, are
    compressed with gzip. Counts are the documents written.
    """
    tables = refresh_tables(spark, source_dir, lake_dir)
    tables.update(forecast_refresh_tables_of(tables, lake_dir))
    counts = []
    for name, df in tables.items():
        target = write_documents(df, f"{lake_dir}/documents/{name}", "gzip" if name == "enriched_sales" else "none")
        counts.append(count_documents(spark, target).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def constraint_check(spark: SparkSession, source_dir: str, lake_dir: str) -> DataFrame:
    """Quarantine rows that break a primary or foreign key and count them per table and rule.

    Each table's violating rows are written, with their rule, under
    ``quarantine/<table>`` partitioned by rule; the counts are read back.
    """
    t = load_tables(spark, source_dir)
    violations = Q.constraint_violations(t.as_dict())
    stored = {name: _written(spark, df, f"{lake_dir}/quarantine/{name}", ["rule"]) for name, df in violations.items()}
    return Q.violation_counts(stored)


def standardize_customers(spark: SparkSession, source_dir: str, lake_dir: str) -> DataFrame:
    """Store the customers with official labels and return them.

    Customers with a label that fits none are set aside as they were, with the
    names of these columns, under ``quarantine/customer_labels``.
    """
    customers = load_tables(spark, source_dir).customers
    stored = _written(spark, L.standardized_customers(customers), f"{lake_dir}/silver/standardized_customers")
    rejected = stored.where("rejected != ''").select("customer_id", "rejected")
    replace_table(customers.join(rejected, "customer_id"), f"{lake_dir}/quarantine/customer_labels")
    return stored
