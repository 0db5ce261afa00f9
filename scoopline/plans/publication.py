"""All silver, gold and forecast tables published together, after checks.

A load builds its tables in a folder of its own, where no reader looks. It is
published by writing one small list of its tables, which is complete or absent:
so readers get every table from the same load whenever they look, also when a
job stops midway. Earlier sets stay, and readers can go back to them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoopline.operators.forecast import MIN_MONTHS
from scoopline.operators.silver import product_catalog
from scoopline.plans.refresh import forecast_refresh_tables_of, refresh_tables_of
from scoopline.session import matching_paths
from scoopline.sources.files import current_version, replace_table
from scoopline.sources.tables import ShopTables

LIST_SCHEMA = "table_name string, folder string, columns string, row_count bigint, previous_rows bigint"


class LoadRefused(ValueError):
    """A load that isn't fit to be published; the message says why."""


def load_problems(t: ShopTables) -> list[str]:
    """Why a load of these tables may not be published; empty if it may.

    A source table without rows stands for a failed export. The forecast needs
    enough months of sales, and the production plan a catalogued product sold.
    """
    problems = [f"{name} is empty" for name, df in t.as_dict().items() if df.isEmpty()]
    if problems:
        return problems
    months = t.tickets.where(F.col("ts").isNotNull()).select(F.trunc("ts", "month")).distinct().count()
    if months < MIN_MONTHS:
        problems.append(f"tickets cover {months} months, and the forecast needs {MIN_MONTHS}")
    known = product_catalog(t.products).where(F.col("flavor").isNotNull() & F.col("category").isNotNull())
    if t.ticket_lines.join(F.broadcast(known), "product_id", "left_semi").isEmpty():
        problems.append("no product of the catalog was sold")
    return problems


class PublishedTables:
    """The published sets under ``folder``, of which readers see the newest."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._lists = f"{folder}/published"

    def listing(self) -> DataFrame:
        """The tables readers see now, with their rows and those in the set before; empty before the first set."""
        if not matching_paths(self.spark, f"{self._lists}/version-*/_SUCCESS"):
            return self.spark.createDataFrame([], LIST_SCHEMA)
        return self.spark.read.schema(LIST_SCHEMA).parquet(current_version(self.spark, self._lists))

    def tables(self) -> dict[str, DataFrame]:
        """Every published table, all from one set; they stay readable after later sets."""
        return self._read(self.listing())

    def previous_tables(self) -> dict[str, DataFrame]:
        """Every table of the set published before the current one; empty if there is none."""
        earlier = sorted(matching_paths(self.spark, f"{self._lists}/version-*/_SUCCESS"))[:-1]
        return self._read(self.spark.read.schema(LIST_SCHEMA).parquet(earlier[-1].rsplit("/", 1)[0])) if earlier else {}

    def _read(self, listing: DataFrame) -> dict[str, DataFrame]:
        return {row["table_name"]: self.spark.read.schema(StructType.fromJson(json.loads(row["columns"]))).parquet(row["folder"])
                for row in listing.collect()}

    def publish(self, t: ShopTables) -> None:
        """Check a load, build its 13 tables, and show all of them to readers at once.

        Raises :class:`LoadRefused`, with readers undisturbed, when the load isn't fit.
        """
        if problems := load_problems(t):
            raise LoadRefused("; ".join(problems))
        load = f"{self.folder}/loads/{uuid.uuid4().hex}"
        built = refresh_tables_of(t, load)
        built |= forecast_refresh_tables_of(built, load)
        before = {r["table_name"]: r["row_count"] for r in self.listing().collect()}
        rows = [(name, current_version(self.spark, f"{load}/*/{name}"), df.schema.json(), df.count(), before.get(name))
                for name, df in built.items()]
        replace_table(self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), self._lists)
