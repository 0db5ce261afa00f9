"""Data-quality queries: row census, key violations and orphaned references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoopline.functions.rounding import round_half_even
from scoopline.operators.joins import left_join_nonnull
from scoopline.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from scoopline.sources.tables import distinct_lines, distinct_tickets


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per table, repeated rows included, plus a grand total whose table_name is null."""
    counts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    stacked = reduce(DataFrame.unionByName, counts)
    return stacked.rollup("table_name").agg(F.sum("row_count").cast("long").alias("row_count"))


def key_violations(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key values of the sale lines that occur in two or more rows or contain a null.

    Grouping treats nulls as equal, so all rows sharing a null-bearing value
    form one group.
    """
    cols = keys or PRIMARY_KEYS["ticket_lines"]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return (
        lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"), F.max(any_null.cast("int")).alias("_null"))
        .where((F.col("rows") > 1) | (F.col("_null") == 1))
        .select(*cols, F.col("rows").cast("long").alias("rows"))
    )


ORPHAN_COLUMNS = ["source", "missing", "ticket_id", "product_id", "flavor_id", "ref_id"]


def orphan_rows(lines: DataFrame, tickets: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct lines whose ticket or product is missing, and distinct tickets whose customer is missing.

    A null reference is not an orphan. The product check is a broadcast anti
    join against the fixed-size catalog; the ticket and customer checks are
    shuffle anti joins on their keys, with the parent keys de-duplicated
    map-side first so repeated keys cannot load one task.
    """
    dl = distinct_lines(lines, [])
    ticket_ids = tickets.select("ticket_id").distinct()
    no_ticket = dl.join(ticket_ids, "ticket_id", "left_anti").select(
        F.lit("ticket_lines").alias("source"), F.lit("ticket").alias("missing"),
        "ticket_id", "product_id", "flavor_id", F.col("ticket_id").alias("ref_id"))
    no_product = dl.join(F.broadcast(products.select("product_id")), "product_id", "left_anti").select(
        F.lit("ticket_lines").alias("source"), F.lit("product").alias("missing"),
        "ticket_id", "product_id", "flavor_id", F.col("product_id").alias("ref_id"))
    no_customer = (
        distinct_tickets(tickets, ["ticket_id", "customer_id"]).where(F.col("customer_id").isNotNull())
        .join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
        .select(F.lit("tickets").alias("source"), F.lit("customer").alias("missing"), "ticket_id",
                F.lit(None).cast("long").alias("product_id"), F.lit(None).cast("long").alias("flavor_id"),
                F.col("customer_id").alias("ref_id"))
    )
    return no_ticket.unionByName(no_product).unionByName(no_customer).select(*ORPHAN_COLUMNS)


def _present(parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Distinct parent key values with a marker column."""
    return parent.select(F.col(parent_col).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))


def constraint_violations(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every stored row that breaks a key rule, tagged with its rule, per table.

    Rules: 'null_key' (a null in any primary-key column), 'duplicate_key' (a
    non-null key value held by more than one row, every such row included) and
    'orphan' (a non-null foreign key without a parent row; a row breaking two
    foreign keys is one orphan row). Repeated keys are found with a
    partially aggregated count per key and flagged with a semi join, so a key
    held by a large share of the rows is counted map-side and its rows are
    split by adaptive skew handling rather than gathered in one window task.
    """
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        keys = PRIMARY_KEYS[name]
        any_null: Column = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        null_rows = df.where(any_null).withColumn("rule", F.lit("null_key"))
        keyed = df.where(~any_null)
        repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(*keys)
        dup_rows = keyed.join(repeated, keys, "left_semi").withColumn("rule", F.lit("duplicate_key"))
        parts = [null_rows, dup_rows]
        fks = [(c, p, pc) for (child, c, p, pc) in FOREIGN_KEYS if child == name and p in tables]
        if fks:
            flagged = df
            broken: list[Column] = []
            for i, (col, parent, parent_col) in enumerate(fks):
                flag = f"_fk{i}"
                parent_keys = _present(tables[parent], parent_col, flag)
                if parent == "products":
                    parent_keys = F.broadcast(parent_keys)
                flagged = left_join_nonnull(flagged, parent_keys, col, f"_{flag}_key")
                broken.append(F.col(col).isNotNull() & F.col(flag).isNull())
            any_broken = reduce(lambda a, b: a | b, broken)
            orphans = flagged.where(any_broken).select(*df.columns).withColumn("rule", F.lit("orphan"))
            parts.append(orphans)
        out[name] = reduce(DataFrame.unionByName, parts)
    return out


def violation_counts(violations: dict[str, DataFrame]) -> DataFrame:
    """Violating rows per (table_name, rule); pairs without violations have no row."""
    counts = [df.groupBy("rule").agg(F.count(F.lit(1)).alias("violating_rows")).select(
        F.lit(name).alias("table_name"), "rule", F.col("violating_rows").cast("long").alias("violating_rows"))
        for name, df in violations.items()]
    return reduce(DataFrame.unionByName, counts)


# Ticket ids per range of the running maximum.
ARRIVAL_RANGE = 100_000


def late_tickets(tickets: DataFrame, width: int = ARRIVAL_RANGE) -> DataFrame:
    """Tickets that reached the back office after a later-sold ticket, and by how much.

    Arrival order is ticket_id order. A ticket is late when some ticket with a
    smaller id was sold after it; its lateness is the latest such sale time
    minus its own. The running maximum over arrival order is a distributed
    prefix scan: each range of ``width`` ticket ids takes its own running
    maximum, and the maxima of all earlier ranges (one row per range) are
    carried in, so no window holds all tickets.
    """
    t = distinct_tickets(tickets, ["ticket_id", "ts"]).where(F.col("ts").isNotNull())
    ranged = t.withColumn("_range", F.floor(F.col("ticket_id") / width))
    per_range = ranged.groupBy("_range").agg(F.max("ts").alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_range", F.max("_range_max").over(before).alias("_carry"))
    within = Window.partitionBy("_range").orderBy("ticket_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_running", F.max("ts").over(within)).join(F.broadcast(carry), "_range", "left")
    latest = F.greatest(F.col("_running"), F.col("_carry"))
    seconds = F.timestamp_diff("SECOND", F.col("ts"), F.col("latest_earlier_sale")).cast("long")
    return scanned.withColumn("latest_earlier_sale", latest).where(F.col("latest_earlier_sale") > F.col("ts")).select(
        "ticket_id", "ts", "latest_earlier_sale", seconds.alias("lateness_seconds"),
        round_half_even(seconds / F.lit(3600.0), 2).alias("lateness_hours"))
