"""Near-duplicate documents by one-permutation MinHash, with links confirmed on full shingle sets.

Each document becomes the set of its word shingles. One hash per shingle fills a
sketch: the hash range is cut into bins and each bin keeps its smallest hash. An
empty bin borrows from a filled one chosen at random per bin (optimal
densification), so short documents are compared as reliably as long ones. Bands
of bins are bucket keys; similar documents share at least one bucket.

Documents with equal sets form a class and go on as one. In each bucket every
class is compared with one centre, so a bucket of any size gives only as many
candidate pairs as it has members. Confirmed links join classes into components.
What a star can't see is a link between two members that don't resemble the centre.
So buckets that still hold several components get other centres, round after round,
as long as this joins components. Only what is apart even then is compared pair by
pair, across components.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from scoopline.llm.components import connected_components
from scoopline.llm.storage import release, stored

# 40 bands of 5 bins: a pair of similarity 0.8 shares no band once in ten million times.
BANDS, BAND_ROWS = 40, 5
BINS = BANDS * BAND_ROWS
# Rounds of stars at most; what they leave apart is compared in any case.
ROUNDS = 3
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """Row n holds the n-th choice of every bin among the bins to borrow from, each bin's choices in random order."""
    return np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=0)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    Words are runs of anything but ASCII white space, with A to Z lower-cased. A
    text of fewer than ``size`` words has one shingle, the whole; a text without
    words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(words))
    combined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        combined = _mixed(combined * _A + hashes[i:len(words) - size + 1 + i])
    return np.unique(combined)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation sketch of a set that isn't empty: one hash per bin."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, dtype=np.uint64)
    filled[bins[first]] = shingles[first]
    full = np.zeros(BINS, dtype=bool)
    full[bins[first]] = True
    empty, lender = np.flatnonzero(~full), np.arange(BINS)
    for choice in _donors():
        if not empty.size:
            break
        lender[empty] = choice[empty]
        empty = empty[~full[choice[empty]]]
    return filled[lender]


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_ROWS).T:
        keys = _mixed(keys * _B + column)
    return keys


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _sketched(text: Column, size: int) -> Column:
    """Number of shingles, two hashes of the whole set and the band keys of a text column."""
    fields = StructType().add("n", LongType()).add("h1", LongType()).add("h2", LongType()).add(
        "bands", ArrayType(LongType()))

    @F.pandas_udf(fields)
    def make(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingle_set(text, size)
            whole = _signed(np.array([np.bitwise_xor.reduce(s), _mixed(s + _B).sum()], dtype=np.uint64))
            rows.append((s.size, *whole.tolist(), _signed(band_keys(sketch(s))) if s.size else None))
        return pd.DataFrame(rows, columns=["n", "h1", "h2", "bands"])

    return make(text)


def _shingles(text: Column, size: int) -> Column:
    @F.pandas_udf(ArrayType(LongType()))
    def make(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(shingle_set(t, size)) for t in texts], dtype=object)

    return make(text)


def _star_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's centre, as distinct pairs ``a`` < ``b``.

    The centre is the member that shares most buckets with most others, which is
    the one that most others resemble.
    """
    popular = members.groupBy("node").agg(F.sum("members").alias("shared"))
    centres = members.join(popular, "node").groupBy("bucket").agg(
        F.max(F.struct("shared", (-F.col("node")).alias("node"))).alias("c")).select(
            F.col("bucket"), (-F.col("c.node")).alias("centre"))
    return members.join(centres, "bucket").where("node != centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _least_share(percent: int) -> float:
    """What two similar sets must share, as a part of their sizes together."""
    return percent / (100 + percent)


def _mixed_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members, with their component, of the buckets that hold several components."""
    placed = members.join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(mixed.select("bucket"), "bucket")


def _other_stars(members: DataFrame, turn: int) -> DataFrame:
    """Each member of a mixed bucket with one of the bucket's other components, as distinct pairs ``a`` < ``b``.

    Every bucket draws its own centre, a new one each ``turn``, so a member meets at most as many others as it has buckets.
    """
    centres = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "bucket", "node").alias("draw"), "node", "root")).alias("c"))
    return members.join(centres.select("bucket", "c.node", F.col("c.root").alias("centre_root")).withColumnRenamed("node", "centre"), "bucket").where(
        "root != centre_root").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (
        F.size("sa") + F.size("sb")).alias("both"))
            .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b"))


def _rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which members of mixed buckets can find similar ones in other components.

    Sets with enough in common share one of their rarest shingles: with shingles
    ordered by frequency, the share that may differ and one more are enough to
    look at.
    """
    nodes = members.select("node", "root").distinct()
    shingles = stored(sets.join(nodes, "node").select(
        "node", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("s")), "mixed-shingles")
    frequency = shingles.groupBy("s").agg(F.count(F.lit(1)).alias("f"))
    rare_first = F.row_number().over(Window.partitionBy("node").orderBy("f", "s"))
    prefixes = shingles.join(frequency, "s").withColumn("place", rare_first).where(
        (F.col("f") > 1) & (F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))
    prefixes = stored(prefixes.select("s", "node", "root", "n", "place"), "prefixes")
    several = prefixes.groupBy("s").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.min("n").alias("smallest")).where("low < high")
    share = _least_share(percent)
    kept = stored(prefixes.join(several, "s").where(
        F.col("n") - F.col("place") + 1 >= share * (F.col("n") + F.col("smallest")) - 1e-6)
        .select("s", "node", "root", "n", "place"), "prefixes")
    release(shingles, prefixes)
    return kept


def _remaining_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that may still be similar, by their ``rare`` shingles.

    The places of the first common shingle bound what can follow.
    """
    share = _least_share(percent)
    a, b = rare.alias("x"), rare.alias("y")
    possible = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    return a.join(b, (F.col("x.s") == F.col("y.s")) & (F.col("x.node") < F.col("y.node"))
                  & (F.col("x.root") != F.col("y.root"))
                  & (possible >= share * (F.col("x.n") + F.col("y.n")) - 1e-6)).select(
                      F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def find_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of every row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    Documents are linked if at least ``percent`` per cent of their shingles of
    ``size`` words, taken together, are common to both. ``component_id`` is the
    smallest ``doc_id`` reachable over links. A document without words is linked
    with nothing. Rows that repeat a ``doc_id`` count as one document. Rows without
    one join the component of an equal text, if any, and never name it. Other
    columns aren't read.
    """
    texts = documents.select("doc_id", "text")
    rows = stored(texts.select("doc_id", _sketched(F.col("text"), size).alias("k")).select("doc_id", "k.*"), "sketches")
    classes = stored(rows.where("n > 0 AND doc_id IS NOT NULL").groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                     .select("h1", "h2", F.col("first.doc_id").alias("node"), "first.bands"), "classes")
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(buckets.join(shared, "bucket"), "buckets")
    sets = stored(texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("node"), _shingles(F.col("text"), size).alias("shingles")), "shingle-sets")
    roots = connected_components(_confirmed(_star_pairs(members), sets, percent))
    for turn in range(ROUNDS):
        mixed = stored(_mixed_members(members, roots), "mixed-buckets")
        more = stored(_confirmed(_other_stars(mixed, turn), sets, percent), "links")
        release(mixed)
        if more.isEmpty():
            release(more)
            break
        roots = connected_components(roots.union(more).toDF("a", "b"))
        release(more)
    rare = _rare_shingles(_mixed_members(members, roots), sets, percent)
    more = stored(_confirmed(_remaining_pairs(rare, percent), sets, percent), "links")
    release(rare, members, sets)
    if not more.isEmpty():
        roots = connected_components(roots.union(more).toDF("a", "b"))
    found = stored(
        rows.join(classes.select("h1", "h2", "node"), ["h1", "h2"], "left").join(roots, "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"),
                F.when(F.col("n") > 0, F.coalesce("root", "node")).otherwise(F.col("doc_id")).alias("component_id")), "near-duplicates")
    release(more, rows, classes)
    return found


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only the smallest ``doc_id`` of every component of near-duplicates.

    Of rows that repeat a ``doc_id`` one stays. Rows without a ``doc_id`` stay.
    """
    found = find_near_duplicates(documents, size, percent)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = stored(found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*documents.columns).dropDuplicates(["doc_id"]))
