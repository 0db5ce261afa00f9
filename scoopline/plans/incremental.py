"""The eight gold marts, kept current batch by batch without reading the history again.

Every mart is a function of sums: revenue per month and customer, baskets per line
count, tickets per hour, and so on. These sums are stored. A batch is first reduced
to the tickets and lines that no earlier batch brought, which needs only the stored
rows of the same ranges of ticket ids. Then the sums of the tickets it touches are
taken twice, as they were and as they are now, and the difference is added to the
stored sums. So tickets and their lines may arrive apart, late, repeatedly and in any
order. Distinct customers are counted from the sums per period and customer, of
which only the periods a batch touches are read.

A batch writes new files next to the old ones and counts once its marker is
complete. Until then, and after a failure, readers see the marts of the last batch,
and the batch can simply be applied again. One writer at a time.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from scoopline.operators import baskets as B
from scoopline.operators import products as P
from scoopline.operators import sales as S
from scoopline.operators import silver as V
from scoopline.operators import staffing as O
from scoopline.plans.upsert import in_buckets
from scoopline.session import matching_paths, path_exists
from scoopline.sources.sales_log import BUCKET, BUCKET_WIDTH, bucket_of
from scoopline.sources.schemas import PRIMARY_KEYS, SOURCE_SCHEMAS
from scoopline.sources.tables import ShopTables, distinct_lines, distinct_tickets

BATCH, PERIOD = "batch", "period"
SALES = {"tickets": distinct_tickets, "ticket_lines": distinct_lines}

# The marts and the columns that name their rows.
MART_KEYS = {
    "period_sales_mart": ["kind", "period"],
    "hourly_traffic": ["hour", "weekday"],
    "product_performance": ["product_id"],
    "segment_performance": ["segment"],
    "payment_mix": ["payment_method"],
    "wholesale_mart": ["kind", "rank"],
    "shift_staffing": ["date", "shift"],
    "ticket_composition_mart": ["kind", "lines", "segment"],
}

# Stored sums and their keys; all other columns add up.
SUM_KEYS = {
    "periods": [PERIOD, "kind", "year", "number", "customer_id"],
    "hours": ["_date", "hour", "weekday", "day_name"],
    "methods": ["payment_method"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "wholesale_products": ["product_id"],
    "wholesale_customers": ["customer_id"],
    "basket_sizes": ["lines"],
    "basket_totals": ["_t"],
    "basket_customers": ["customer_id"],
}


def _sums(tickets: DataFrame, lines: DataFrame, basket: DataFrame) -> dict[str, DataFrame]:
    """The sums of whole tickets: all that is known so far of a ticket, its lines and its basket, without copies."""
    sold = V.calendar_of_tickets(tickets)
    wholesale = lines.where(F.col("channel") == P.WHOLESALE_CHANNEL)

    def per_period(kind: str, number: str) -> DataFrame:
        sums = S.customer_sums(sold.where("ts IS NOT NULL"), ["year", number]).withColumnRenamed(number, "number")
        return sums.withColumns({"kind": F.lit(kind), PERIOD: F.concat_ws("-", F.lit(kind), "year", "number")})

    return {
        "periods": per_period("month", "month").unionByName(per_period("week", "week")),
        "hours": S.hour_sums(sold),
        "methods": S.method_sums(sold),
        "customers": S.customer_sums(sold.where("customer_id IS NOT NULL"), []),
        "products": P.product_sums(lines),
        "wholesale_products": P.product_sums(wholesale),
        "wholesale_customers": P.wholesale_spend(lines, tickets),
        "basket_sizes": B.basket_size_sums(basket),
        "basket_totals": B.basket_total_counts(basket),
        "basket_customers": B.customer_basket_sums(basket),
    }


def _added(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """The sums of all parts, in the columns and types of the first; what adds up to nothing is left out."""
    kinds = {f.name: f.dataType for f in parts[0].schema.fields if f.name not in keys}
    total = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in kinds.items()])
    return total.where(reduce(or_, [F.coalesce(F.col(c), F.lit(0)) != 0 for c in kinds]))


def _change(after: DataFrame, before: DataFrame | None, keys: list[str]) -> DataFrame:
    if before is None:
        return after
    return _added([after, before.withColumns({c: -F.col(c) for c in before.columns if c not in keys})], keys)


def _marts(sums: dict[str, DataFrame], periods: DataFrame, t: ShopTables) -> dict[str, DataFrame]:
    """The marts from the stored sums, by the same operators as a full refresh."""
    def of(kind: str, number: str) -> DataFrame:
        own = periods.where(F.col("kind") == kind).withColumnRenamed("number", number)
        return S.stats_of_totals(own, ["year", number])

    hours = sums["hours"]
    return {
        "period_sales_mart": S.period_sales_mart(S.monthly_rows(of("month", "month")), S.weekly_rows(of("week", "week"))),
        "hourly_traffic": S.traffic_of_hours(hours),
        "product_performance": P.performance_of_products(sums["products"], t.products),
        "segment_performance": S.performance_of_customers(sums["customers"], t.customers),
        "payment_mix": S.mix_of_methods(sums["methods"]),
        "wholesale_mart": P.wholesale_mart(P.wholesale_of_products(sums["wholesale_products"], t.products),
                                           P.top_customers(sums["wholesale_customers"], t.customers)),
        "shift_staffing": O.staffing_of_hours(t.shifts, hours.select(
            F.col("_date").alias("_d"), "hour", F.col("_tickets").alias("_n"))),
        "ticket_composition_mart": B.ticket_composition_mart(
            B.summary_of_sums(sums["basket_sizes"], sums["basket_totals"]), B.distribution_of_sizes(sums["basket_sizes"]),
            B.segments_of_customers(sums["basket_customers"], t.customers)),
    }


class IncrementalMarts:
    """The marts kept under ``state_dir``. ``t`` gives the tables that don't change; its sales aren't read."""

    def __init__(self, spark: SparkSession, state_dir: str, t: ShopTables, width: int = BUCKET_WIDTH):
        self.spark, self.state_dir, self.t, self.width = spark, state_dir, t, width

    def _batches(self) -> list[str]:
        """Complete batches, oldest first."""
        done = matching_paths(self.spark, f"{self.state_dir}/complete/batch-*/_SUCCESS")
        return sorted(path.rsplit("/", 2)[1] for path in done)

    def _write(self, rows: DataFrame, name: str, batch: str, partition_by: str | None = None) -> DataFrame:
        path = f"{self.state_dir}/{name}/{BATCH}={batch}"
        rows.write.partitionBy(*([partition_by] if partition_by else [])).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _known(self, name: str, batches: list[str], buckets: list[int]) -> DataFrame:
        """Rows of earlier batches in the given ranges of ticket ids."""
        schema = StructType([*SOURCE_SCHEMAS[name].fields]).add(BUCKET, LongType()).add(BATCH, StringType())
        path = f"{self.state_dir}/{name}"
        rows = self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return rows.where(F.col(BATCH).isin(batches) & F.col(BUCKET).isin(buckets)).drop(BATCH, BUCKET)

    def _new_rows(self, rows: DataFrame, name: str, known: DataFrame, batch: str) -> DataFrame:
        """Log the rows whose key no earlier batch brought, one of each."""
        new = SALES[name](rows).join(known.select(*PRIMARY_KEYS[name]), PRIMARY_KEYS[name], "left_anti")
        new = new.select(*SOURCE_SCHEMAS[name].fieldNames(), bucket_of(F.col("ticket_id"), self.width).alias(BUCKET))
        return self._write(in_buckets(new, self.width), name, batch, BUCKET).drop(BUCKET)

    def _stored_sums(self, sales: dict[str, DataFrame], name: str, batch: str) -> dict[str, DataFrame]:
        """The sums of ``sales``, whose baskets are stored first, because several sums read them."""
        basket = self._write(B.baskets(sales["ticket_lines"], sales["tickets"]), name, batch)
        return _sums(sales["tickets"], sales["ticket_lines"], basket)

    def _merged_periods(self, change: DataFrame, last: str | None, batch: str) -> DataFrame:
        """Update the touched periods' sums per customer; return the totals of all periods.

        The totals say which batch holds a period's sums, so only the touched ones
        are read. There are as many as there are months and weeks.
        """
        keys = SUM_KEYS["periods"]
        change = self._write(change, "period_changes", batch)
        touched = [r[0] for r in change.select(PERIOD).distinct().collect()]
        parts, untouched = [change], []
        if last:
            totals = self.spark.read.parquet(f"{self.state_dir}/period_totals/{BATCH}={last}")
            held: dict[str, list[str]] = {}
            for r in totals.where(F.col(PERIOD).isin(touched)).select("held_by", PERIOD).collect():
                held.setdefault(r["held_by"], []).append(r[PERIOD])
            parts += [self.spark.read.schema(change.schema).parquet(f"{self.state_dir}/periods/{BATCH}={b}").where(F.col(PERIOD).isin(p))
                      for b, p in held.items()]
            untouched = [totals.where(~F.col(PERIOD).isin(touched))]
        merged = self._write(_added(parts, keys).hint("rebalance", F.col(PERIOD)), "periods", batch, PERIOD)
        fresh = S.customer_totals(merged, keys[:-1]).withColumn("held_by", F.lit(batch))
        return self._write(reduce(DataFrame.unionByName, [fresh, *untouched]), "period_totals", batch)

    def apply(self, tickets: DataFrame, lines: DataFrame) -> bool:
        """Take in a batch of ``tickets`` and ``lines`` and store the marts anew; False if it brought nothing new.

        The list of touched ticket ranges reaches the driver; it is bounded by the
        number of ranges.
        """
        batches = self._batches()
        last, batch = (batches or [None])[-1], f"batch-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        ids = tickets.select("ticket_id").union(lines.select("ticket_id"))
        buckets = [r[0] for r in ids.select(bucket_of(F.col("ticket_id"), self.width)).distinct().collect()]
        known = {name: self._known(name, batches, buckets) for name in SALES}
        new = {name: self._new_rows(rows, name, known[name], batch)
               for name, rows in (("tickets", tickets), ("ticket_lines", lines))}
        if all(rows.isEmpty() for rows in new.values()):
            return False
        before: dict[str, DataFrame] = {}
        if last:
            touched = new["tickets"].select("ticket_id").union(new["ticket_lines"].select("ticket_id")).distinct()
            known = {name: self._write(rows.join(touched, "ticket_id", "left_semi"), f"touched_{name}", batch)
                     for name, rows in known.items()}
            before = self._stored_sums(known, "baskets_before", batch)
            new = {name: known[name].unionByName(rows) for name, rows in new.items()}
        changes = {name: _change(rows, before.get(name), SUM_KEYS[name]) for name, rows in self._stored_sums(new, "baskets", batch).items()}

        def merged(name: str) -> DataFrame:
            change = changes[name]
            if name == "periods":
                return self._merged_periods(change, last, batch)
            if last:
                stored = self.spark.read.schema(change.schema).parquet(f"{self.state_dir}/{name}/{BATCH}={last}")
                change = _added([stored, change], SUM_KEYS[name])
            return self._write(change, name, batch)

        with ThreadPoolExecutor(max_workers=8) as pool:
            sums = dict(zip(changes, pool.map(merged, changes), strict=True))
            marts = _marts(sums, sums["periods"], self.t)
            list(pool.map(lambda name: self._write(marts[name], f"marts/{name}", batch), marts))
        self.spark.range(1).write.parquet(f"{self.state_dir}/complete/{batch}")
        return True

    def marts(self) -> dict[str, DataFrame]:
        """The stored marts as of the last complete batch."""
        batches = self._batches()
        if not batches:
            raise FileNotFoundError(f"no complete batch under {self.state_dir}")
        return {name: self.spark.read.parquet(f"{self.state_dir}/marts/{name}/{BATCH}={batches[-1]}") for name in MART_KEYS}
