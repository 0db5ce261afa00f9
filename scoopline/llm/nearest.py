"""Exact top-k by inner product with the threshold algorithm.

Vectors are dealt into blocks. Each block keeps, per dimension, its vectors
sorted by that component. A query walks all lists at once from the end that its
own component favours, scores every vector it meets, and stops when no vector
further down any list could still reach its k-th best score, or none is left. The k best of each
block are then merged. Components are integers, so scores and ties are exact.

Queries are dealt into groups as well, and every pair of query group and block
is one unit of work. Neither side has to fit on one machine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BLOCK_ROWS = 16384
QUERY_ROWS = 1024
STEP = 64


def integer_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null, empty or not finite throughout."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(sound & (F.size(wide) > 0), F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


class SortedLists:
    """One block of vectors with its per-dimension order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) of the block for one query, its own id left out; ties to smaller ids."""
        rows = len(self.ids)
        used = np.flatnonzero(query)
        if not used.size:
            chosen = np.sort(self.ids[self.ids != query_id])[:k]
            return [(0, int(i)) for i in chosen]
        rising = query[used] > 0
        met = np.zeros(rows, dtype=bool)
        best: list[tuple[int, int]] = []
        depth, step = 0, STEP
        while depth < rows:
            end = min(depth + step, rows)
            lists = np.where(rising, self.order[::-1][depth:end, used], self.order[depth:end, used])
            before = met.copy()
            met[lists] = True
            fresh = np.flatnonzero(met & ~before)
            depth, step = end, step * 2
            scores = self.vectors[fresh] @ query
            keep = self.ids[fresh] != query_id
            if len(best) == k:
                keep &= scores >= best[-1][0]
            found = zip(scores[keep].tolist(), self.ids[fresh[keep]].tolist(), strict=True)
            best = sorted([*best, *found], key=lambda pair: (-pair[0], pair[1]))[:k]
            reachable = int(self.vectors[lists[-1], used] @ query[used])
            if met.all() or len(best) == k and best[-1][0] > reachable:
                break
        return best


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``components`` (array of long, as
    ``integer_components`` gives them). Rows whose components are null take no
    part, and a query meets only vectors of its own length. A query's own id is
    left out. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id, and fewer than ``k`` rows come back where fewer
    vectors exist. Of repeated rows with one id, each counts.
    """
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("components").alias("query")).where(
        "query IS NOT NULL")
    held = vectors.select("vec_id", "components").where("components IS NOT NULL")
    blocks = max(1, -(-held.count() // BLOCK_ROWS))
    groups = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(rows: DataFrame, name: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own share, once for every share of the other side."""
        return rows.withColumns({
            "size": F.size(name), own: F.pmod(F.xxhash64(rows.columns[0]), F.lit(n_own)),
        }).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    keys = ["size", "block", "share"]
    left = dealt(asked, "query", "share", groups, "block", blocks)
    right = dealt(held, "components", "block", blocks, "share", groups)

    def search(asked_part: pd.DataFrame, held_part: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked_part) and len(held_part):
            lists = SortedLists(held_part["vec_id"].to_numpy(), np.stack(held_part["components"].to_numpy()))
            rows = [(q, i, score) for q, vector in zip(asked_part["query_id"], asked_part["query"], strict=True)
                    for score, i in lists.best(q, np.asarray(vector), k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
