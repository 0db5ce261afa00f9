"""Loading the six raw tables and the de-duplicated views most queries start from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopline.sources.schemas import PRIMARY_KEYS, SOURCE_SCHEMAS


@dataclass(frozen=True)
class ShopTables:
    """The six raw tables of one data set."""

    products: DataFrame
    customers: DataFrame
    tickets: DataFrame
    ticket_lines: DataFrame
    shifts: DataFrame
    weather: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "products": self.products,
            "customers": self.customers,
            "tickets": self.tickets,
            "ticket_lines": self.ticket_lines,
            "shifts": self.shifts,
            "weather": self.weather,
        }


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema; column names are lower-cased."""
    schema = SOURCE_SCHEMAS[name]
    base = source_dir.rstrip("/")
    path = f"{base}/{name}.parquet" if fmt == "parquet" else f"{base}/{name}"
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.toDF(*[c.lower() for c in df.columns])


def load_tables(spark: SparkSession, source_dir: str) -> ShopTables:
    """Read the six raw Parquet tables of ``source_dir`` (``<name>.parquet`` each)."""
    return ShopTables(**{name: read_table(spark, source_dir, name) for name in SOURCE_SCHEMAS})


def distinct_tickets(tickets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ticket_id, keeping ``columns`` (ticket_id is always kept).

    Rows sharing a ticket_id are re-sent copies of one ticket. The partial
    aggregate of ``dropDuplicates`` removes copies inside each task before the
    shuffle on ticket_id, so a ticket re-sent a million times reaches its
    reducer once per task; the result is partitioned on ticket_id for later
    joins.
    """
    cols = _with_key(columns or tickets.columns, "ticket_id")
    return tickets.select(*cols).dropDuplicates(["ticket_id"])


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (ticket_id, product_id, flavor_id), keeping ``columns`` besides the key.

    Lines equal in the key are exact copies, so the distinct rows are the
    distinct lines. A hash aggregate removes copies inside each task before the
    shuffle, so even a line sent a million times reaches its reducer once per
    task. Rows are grouped as they are, without a collection per ticket, which
    would need several times the memory and time.
    """
    key = PRIMARY_KEYS["ticket_lines"]
    cols = key + [c for c in (columns if columns is not None else lines.columns) if c not in key]
    return lines.select(*cols).distinct()


def _with_key(columns: list[str], key: str) -> list[str]:
    return columns if key in columns else [key, *columns]


def ticket_date(ts_col: str = "ts"):
    """Calendar date of a sale timestamp."""
    return F.to_date(F.col(ts_col))
