"""Exact histogram of encoded document lengths, and what it answers about context limits.

Documents are counted by their encoded length. Suffix sums over the histogram
then give, for every length taken as a context limit, how many documents reach
it and how many tokens remain when each document is cut there. No later
question about limits or quantiles needs the texts again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoopline.llm.storage import stored
from scoopline.llm.tokens import encode, tokenizer_dir

# Lengths per block of the two-level suffix sums.
BLOCK = 1024


def token_count(text: Column, folder: str | None = None) -> Column:
    """Number of tokens of a text column; null and empty texts have 0."""
    folder = folder or tokenizer_dir()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(t, folder).size if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(documents: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """Number of documents per encoded length: ``n_tokens``, ``documents``.

    Only the column named by ``text`` is read, so other columns may hold
    anything. Repeated rows count each time; an empty table has no lengths.
    """
    return documents.groupBy(token_count(F.col(text), folder).alias("n_tokens")).agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per observed length, read as a context limit of that many tokens.

    Columns: ``n_tokens``; ``documents`` of exactly this length; ``documents_at_least``
    and ``tokens_at_least``, the suffix sums; ``truncated_tokens``, what remains of
    all documents cut at this limit; ``lost_tokens``, what the cut removes; and
    ``quantile``, the share of documents that fit whole.

    The sums run inside blocks of lengths and are completed by the totals of the
    blocks above, so no task holds more than one block of the histogram.
    """
    counts = stored(histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "length-histogram")
    longest_first = Window.partitionBy("one").orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    blocks = (counts.groupBy("block")
              .agg(F.sum("documents").alias("d"), F.sum(F.col("n_tokens") * F.col("documents")).alias("t"))
              .withColumn("one", F.lit(1))
              .select("block", (F.sum("d").over(longest_first) - F.col("d")).alias("documents_above"),
                      (F.sum("t").over(longest_first) - F.col("t")).alias("tokens_above"),
                      F.sum("d").over(Window.partitionBy("one")).alias("all_documents"),
                      F.sum("t").over(Window.partitionBy("one")).alias("all_tokens")))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sums = (counts.join(blocks, "block")
            .withColumn("documents_at_least", F.col("documents_above") + F.sum("documents").over(within))
            .withColumn("tokens_at_least", F.col("tokens_above")
                        + F.sum(F.col("n_tokens") * F.col("documents")).over(within)))
    removed = F.col("tokens_at_least") - F.col("n_tokens") * F.col("documents_at_least")
    return sums.select(
        "n_tokens", "documents", "documents_at_least", "tokens_at_least",
        (F.col("all_tokens") - removed).alias("truncated_tokens"), removed.alias("lost_tokens"),
        (1 - (F.col("documents_at_least") - F.col("documents")) / F.col("all_documents")).alias("quantile"))


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """One row: for each chosen limit, the tokens left when every document is cut there (``at_<limit>``)."""
    return histogram.agg(*[
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents")), F.lit(0)).alias(f"at_{limit}")
        for limit in limits])


def length_quantiles(limits: DataFrame, shares: list[float]) -> DataFrame:
    """One row: for each share, the smallest length that at least this share of documents doesn't exceed."""
    return limits.agg(*[F.min(F.when(F.col("quantile") >= share, F.col("n_tokens"))).alias(f"q_{share:g}")
                        for share in shares])
