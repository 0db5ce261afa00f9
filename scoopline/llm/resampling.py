"""Sampling a corpus towards a target distribution, by the importance of each document.

Documents are compared with a small target corpus over hashed runs of one to three
words. How much more often a bucket occurs in the target than in the corpus is its
gain; a document's weight is the sum of its features' gains. Gumbel noise, fixed by
the document's id and a seed, turns the highest weights into a random sample without
replacement in proportion to importance.

Texts are scanned with an Aho-Corasick automaton of their distinct words. A match
gives the word's payload, its CRC-32 and length; the checksum of a run of words
follows from the payloads of its parts, so no run is ever put together as text.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from scoopline.llm.storage import in_file_order, stored

BUCKETS = 10_000
# Longest run of words that is a feature.
RUN = 3
# Bytes of text scanned with one automaton; a longer text gets one of its own.
SCAN_BYTES = 4 << 20

_BREAK = 0
# ASCII letters in lower case and digits; bytes above belong to words, all others separate them.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


@functools.lru_cache(maxsize=4096)
def _shift(length: int) -> np.ndarray:
    """Tables, one per byte of a CRC-32, whose sum moves a checksum past ``length`` more bytes."""
    # Each row is what one bit of the checksum becomes; squaring doubles the distance.
    moved = np.array([1 << i for i in range(32)], dtype=np.uint32)
    step = np.array([0xEDB88320 if i == 0 else 1 << (i - 1) for i in range(32)], dtype=np.uint32)

    def applied(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
        set_bits = (values[:, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)
        return np.bitwise_xor.reduce(np.where(set_bits == 1, bits, np.uint32(0)), axis=1)

    distance = 8 * length
    while distance:
        if distance & 1:
            moved = applied(step, moved)
        step = applied(step, step)
        distance >>= 1
    return np.stack([applied(moved, np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)])


class Payloads:
    """Checksums and lengths of the words of a dictionary, and of each word after a blank."""

    def __init__(self, words: list[bytes]):
        distinct, self.length = np.unique(np.fromiter(map(len, words), dtype=np.int64), return_inverse=True)
        self.shifts = np.stack([_shift(int(n) + 1) for n in distinct])
        self.alone = np.fromiter(map(zlib.crc32, words), dtype=np.uint32)
        blank = np.array([zlib.crc32(b" " + bytes(n)) ^ zlib.crc32(bytes(n)) for n in distinct.tolist()], dtype=np.uint32)
        self.after_blank = self.alone ^ blank[self.length]

    def extended(self, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Checksums of runs with the checksums ``sums``, each followed by a blank and one more word."""
        tables = self.length[words]
        out = self.after_blank[words]
        for k in range(4):
            out = out ^ self.shifts[tables, k, (sums >> np.uint32(8 * k)) & np.uint32(255)]
        return out


def scan(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words per text, and the text and bucket of every feature."""
    joined = b" \n ".join(t.translate(_FOLDED) for t in texts).decode("latin-1")
    # The line feed stands for the border between two texts; it is no word's character.
    words = ["\n", *(set(joined.split(" ")) - {"", "\n"})]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        automaton.add_word(f" {word} ", i)
    automaton.make_automaton()
    found = np.fromiter(map(itemgetter(1), automaton.iter(f" {joined} ")), dtype=np.int64)
    text = np.cumsum(found == _BREAK)
    payloads = Payloads([w.encode("latin-1") for w in words])
    is_word = found != _BREAK
    sums, whole = payloads.alone[found], is_word
    owners, hashed = [text[is_word]], [sums[is_word] % buckets]
    for n in range(1, RUN):
        sums = payloads.extended(sums[:-1], found[n:])
        whole = whole[:-1] & is_word[n:]
        owners.append(text[n:][whole])
        hashed.append(sums[whole] % buckets)
    return np.bincount(owners[0], minlength=len(texts)), np.concatenate(owners), np.concatenate(hashed).astype(np.int64)


def _portions(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in lists of bounded size; null is empty."""
    portion, size = [], 0
    for text in texts.cast(pa.binary()):
        portion.append(text.as_py() or b"")
        size += len(portion[-1])
        if size >= SCAN_BYTES:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def hashed_features(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``n_words`` and ``features``, the bucket numbers of a text's features as bytes, in place of ``text``.

    They take about as much room as the text, and far less time to read again
    than to find again.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, at = batch.drop_columns(["text"]), 0
            for portion in _portions(batch["text"]):
                words, owners, found = scan(portion, buckets)
                found = found[np.argsort(owners, kind="stable")].astype(_number(buckets))
                ends = np.cumsum(np.bincount(owners, minlength=len(portion))) * found.itemsize
                offsets = pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32))
                rows = kept.slice(at, len(portion))
                at += len(portion)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(words), pa.Array.from_buffers(pa.binary(), len(portion), [None, offsets, pa.py_buffer(found)])],
                    [*rows.schema.names, "n_words", "features"])

    kept = [f for f in texts.schema.fields if f.name != "text"]
    schema = StructType([*kept, StructField("n_words", LongType()), StructField("features", BinaryType())])
    return texts.select(*[f.name for f in kept], "text").mapInArrow(scanned, schema)


def _number(buckets: int) -> np.dtype:
    return np.min_scalar_type(buckets - 1)


def count_features(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many of all ``features`` fall into each bucket; one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_buffer(), dtype=_number(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, counts smoothed by one."""
    n = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + n) / ((corpus + 1.0) * float(target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``n_features`` and ``weight``, the sum of the features' gains, in place of ``features``."""
    # One number per bucket, whatever the size of the corpus.
    shared = hashed.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        number = _number(len(shared.value))
        return pd.Series([int(shared.value[np.frombuffer(f, dtype=number)].sum()) for f in features], dtype="int64")

    size = _number(len(gains)).itemsize
    return hashed.withColumns({"n_features": F.floor(F.octet_length("features") / size), "weight": weight("features")}).drop("features")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """Rank the ``percent`` per cent of ``documents`` (``doc_id``, ``text``) to draw so that they resemble ``target`` (``text``).

    Returns every document's ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``. Documents with at least ``min_words`` words take part;
    the highest scores are drawn and ranked from 1, ties to the smaller id. The
    others' rank is null. A null or wordless text has weight 0. Rows that repeat a
    ``doc_id`` are documents of their own, and documents without one share their
    noise. An empty target prefers what is rare in the corpus. Other columns
    aren't read.
    """
    hashed = stored(hashed_features(documents.select(F.col("doc_id").cast("long"), "text"), buckets), "document-features")
    wanted = hashed_features(target.select("text"), buckets)
    gains = bucket_gains(count_features(hashed, buckets), count_features(wanted, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                     .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = stored(weigh(hashed, gains).withColumn("score", F.col("weight") + noise), "document-weights")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = in_file_order(scored.where(eligible).orderBy(F.desc("score"), "doc_id"), "ranked-documents")
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ranked.withColumn("rank", rank).drop("position").unionByName(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`resample` has drawn, all columns as they are."""
    return documents.join(ranked.where("rank IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_semi").select(*documents.columns)
