"""Stacking differently shaped results in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def tagged_union(parts: dict[str, DataFrame], columns: list[str], tag: str = "kind") -> DataFrame:
    """Rows of every part with ``tag`` set to its name, under the union of their columns.

    A column a part lacks is null in its rows; ``columns`` fixes the order of
    the result (the tag column included).
    """
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in parts.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return stacked.select(*columns)


def long_form(tables: dict[str, DataFrame], keys: dict[str, list[str]], name: str = "table_name") -> DataFrame:
    """Tables of any shape as one: a row per table (``name``), row and non-key column.

    ``item`` joins the row's key values by '|', null as '∅'. A value stands in
    ``number`` or ``text`` by its kind; a null value keeps its row.
    """
    def value(df: DataFrame, column: str) -> Column:
        is_text = isinstance(df.schema[column].dataType, StringType)
        return F.struct(F.lit(column).alias("field"), (F.lit(None) if is_text else F.col(column)).cast("double").alias("number"),
                        (F.col(column) if is_text else F.lit(None)).cast("string").alias("text"))

    parts = []
    for table, df in tables.items():
        item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("∅")) for k in keys[table]])
        values = F.array(*[value(df, c) for c in df.columns if c not in keys[table]])
        parts.append(df.select(F.lit(table).alias(name), item.alias("item"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)
