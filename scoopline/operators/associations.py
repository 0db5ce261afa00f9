"""Products that are bought together, as association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT, MIN_CONFIDENCE = 0.001, 0.1


def product_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct catalogued products of each ticket_id that has any.

    Copies of a line are removed inside each task, before the shuffle on
    ticket_id. The catalog has a fixed size and is broadcast.
    """
    known = lines.select("ticket_id", "product_id").join(F.broadcast(products.select("product_id")), "product_id", "left_semi")
    return known.groupBy("ticket_id").agg(F.collect_set("product_id").alias("items"))


def association_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Every rule 'who buys all of the antecedent also buys the consequent' within both limits, of any length.

    ``baskets`` has one array of distinct ``items`` per basket. Frequent sets come
    from parallel FP-growth, which groups baskets by their frequent items instead
    of listing candidate sets. Its limits are set a trifle lower, so that rounding
    loses no rule that lies exactly on one; the exact ratios then decide.
    """
    below = 1 - 1e-9
    model = FPGrowth(itemsCol="items", minSupport=min_support * below, minConfidence=min_confidence * below).fit(baskets)
    total = baskets.count()
    together = F.round(F.col("support") * total).cast("long")
    rules = model.associationRules.select(
        F.array_join(F.sort_array("antecedent").cast("array<string>"), ",").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"), together.alias("baskets"),
        (together / F.lit(total)).alias("support"), "confidence", "lift")
    return rules.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
