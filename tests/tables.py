"""Small hand-built raw tables for rule tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from scoopline.sources.schemas import SOURCE_SCHEMAS
from scoopline.sources.tables import ShopTables


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def build(spark: SparkSession, products=(), customers=(), tickets=(), ticket_lines=(), shifts=(), weather=()) -> ShopTables:
    """Tables from tuples in schema order; money as numbers or strings, times as ISO text."""
    def conv(name, rows):
        out = []
        for r in rows:
            vals = []
            for f, v in zip(SOURCE_SCHEMAS[name].fields, r):
                t = f.dataType.typeName()
                if v is None:
                    vals.append(None)
                elif t == "decimal":
                    vals.append(d(v))
                elif t == "timestamp_ntz":
                    vals.append(ts(v))
                elif t == "date":
                    vals.append(day(v))
                else:
                    vals.append(v)
            out.append(tuple(vals))
        return spark.createDataFrame(out, SOURCE_SCHEMAS[name])
    return ShopTables(
        products=conv("products", products), customers=conv("customers", customers),
        tickets=conv("tickets", tickets), ticket_lines=conv("ticket_lines", ticket_lines),
        shifts=conv("shifts", shifts), weather=conv("weather", weather),
    )
