"""Packing tokenized documents into sequences of fixed capacity by bulk-synchronous best fit.

Documents longer than the capacity are cut; every full piece is a sequence of its
own. The rest are placed in rounds, longest documents first. A round sorts its
documents and the gaps of all open sequences by size over range partitions, and
one sweep along the sizes gives each document the next gap that is large enough
and not yet taken. Documents that aim at the same gap are told apart by rank: the
second takes the gap after it, and so on. Documents that run past the last gap
wait while gaps are updated, and the round is repeated with them. New sequences
are opened for what the open ones can't hold. Then the next shorter documents follow.

The sweep crosses partitions through a few numbers per partition. A round covers
lengths from one fraction of the capacity to the next, at most twice as long, so
each repetition fills at least a good part of the space left. How many sequences
to open follows from the counts per length, of which there are as many as the
capacity at most.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoopline.llm.storage import release, stored
from scoopline.llm.tokens import encode, tokenizer_dir

END_OF_DOCUMENT = 2
# Rounds end at these fractions of the capacity, and at every further half.
FRACTIONS = [2, 3, 4, 5, 6, 8, 11, 16]
# Sequences that may be opened beyond the least number, per open sequence, where this saves further rounds.
SPARE = 0.001
ROWS_PER_PARTITION = 200_000
# Documents whose pieces are handed on together; their token ids take more memory than the texts.
DOCUMENTS_AT_ONCE = 256


def cut_documents(documents: DataFrame, capacity: int, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize ``documents`` and cut the long ones into pieces of ``capacity`` tokens, the first piece the rest.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (tokens of the document before
    it), ``length`` and ``ids_crc32`` over the ids as little-endian 32-bit
    integers. A document's last id is 2; a null text is that id alone.
    ``with_ids`` adds the piece's ``ids`` themselves.
    """
    folder = folder or tokenizer_dir()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i:i + DOCUMENTS_AT_ONCE] for whole in batches for i in range(0, len(whole), DOCUMENTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text, folder) if text else [], END_OF_DOCUMENT).astype("<u4")
                first = (ids.size - 1) % capacity + 1
                edges = [0, *range(first, ids.size + 1, capacity)]
                rows += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes()), *([ids[a:b].astype(np.int32)] if with_ids else []))
                         for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else ""))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the items and gaps of one range partition, and find how far each item must look ahead.

    ``number`` counts rows of the same kind. ``ahead`` is, for items, the largest
    surplus so far of smaller gaps over items. A last row sums up the partition:
    its ``gap`` is null, ``id`` counts the items and ``number`` the gaps.
    """
    items = gaps = part = 0
    ahead = -(1 << 60)
    for batch in batches:
        gap = batch["gap"].to_numpy()
        n_items, n_gaps = items + np.cumsum(~gap), gaps + np.cumsum(gap)
        surplus = np.maximum.accumulate(np.append(ahead, np.where(gap, -(1 << 60), n_gaps - n_items)))[1:]
        yield batch.assign(number=np.where(gap, n_gaps, n_items), ahead=surplus)
        if len(batch):
            items, gaps, ahead, part = int(n_items[-1]), int(n_gaps[-1]), int(surplus[-1]), int(batch["part"].iloc[0])
    if items or gaps:
        yield pd.DataFrame({"id": [items], "size": [0], "gap": [None], "part": [part], "number": [gaps], "ahead": [ahead]})


def _counts(rows: DataFrame) -> dict[int, int]:
    """Number of ``rows`` of every ``size``; each task hands on one row per size."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            counts.update(batch["size"].value_counts().to_dict())
        yield pd.DataFrame(list(counts.items()), columns=["size", "n"], dtype="int64")

    return dict(rows.select("size").mapInPandas(count, "size long, n long").repartition(1)
                .groupBy("size").agg(F.sum("n")).collect())


def match_round(items: DataFrame, slots: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Match each item with the next free slot of at least its size, smallest first.

    ``items`` and ``slots`` have ``id`` and ``size``. Returns, as a stored table,
    ``item``, ``size`` and ``slot`` (the matched slot's id or null), and the count
    of unmatched items, which are the largest.
    """
    both = items.select("id", "size", F.lit(False).alias("gap")).unionByName(
        slots.select("id", "size", F.lit(True).alias("gap")))
    swept = stored(
        both.repartitionByRange(max(2, rows // ROWS_PER_PARTITION), "size", "gap", "id")
        .sortWithinPartitions("size", "gap", "id").withColumn("part", F.spark_partition_id())
        .mapInPandas(_sweep, "id long, size long, gap boolean, part int, number long, ahead long"), "packing-sweep")
    parts = swept.where("gap IS NULL").select("part", F.col("id").alias("items"), F.col("number").alias("gaps"), "ahead").collect()
    carried, n_items, n_gaps, ahead = [], 0, 0, -1
    for p in sorted(parts, key=lambda p: p["part"]):
        carried.append((p["part"], n_items, n_gaps, ahead))
        ahead = max(ahead, p["ahead"] + n_gaps - n_items)
        n_items, n_gaps = n_items + p["items"], n_gaps + p["gaps"]
    spark = items.sparkSession
    before = spark.createDataFrame(carried, "part int, items long, gaps long, reached long")
    placed = swept.join(F.broadcast(before), "part")
    wanted = placed.where(~F.col("gap")).select(
        F.col("id").alias("item"), "size",
        (F.col("number") + F.col("items") + 1 + F.greatest("reached", F.col("ahead") + F.col("gaps") - F.col("items")))
        .alias("place"))
    offered = placed.where("gap").select((F.col("number") + F.col("gaps")).alias("place"), F.col("id").alias("slot"))
    matched = stored(wanted.join(offered, "place", "left").select("item", "size", "slot"), "packing-round")
    release(swept)
    return matched, max(0, n_items + 1 + ahead - n_gaps) if n_items else 0


def _unmatched(items: dict[int, int], slots: Counter) -> dict[int, int]:
    """Items left over when each takes the next free slot of at least its size, smallest first; counts by size."""
    surplus = left = 0
    for size in sorted(items.keys() | slots.keys(), reverse=True):
        surplus += items.get(size, 0) - slots[size]
        left = max(left, surplus)
    return _largest(items, left)


def _largest(items: dict[int, int], n: int) -> dict[int, int]:
    """Counts by size of the ``n`` largest items."""
    chosen = {}
    for size in sorted(items, reverse=True):
        if n > 0:
            chosen[size] = min(n, items[size])
            n -= items[size]
    return chosen


def _to_open(items: dict[int, int], gaps: dict[int, int], capacity: int, spare: int) -> int:
    """How many sequences to open for ``items`` before a round over ``gaps`` (counts by size).

    The least number that could be needed once the gaps are filled, or up to
    ``spare`` more if then this round places every item.
    """
    longest, shortest = max(items), min(items)
    fitting = {size: n for size, n in gaps.items() if size >= shortest}
    slots = Counter()
    for size, n in fitting.items():
        parts = max(1, size // longest)
        slots[size // parts] += n * parts
    left = _unmatched(items, slots)
    if not left:
        return 0
    count, tokens = sum(left.values()), sum(size * n for size, n in left.items())
    matched = sum(size * n for size, n in items.items()) - tokens
    free = sum(size * n for size, n in fitting.items()) - matched
    room = sum(n * max(0, size // min(left) - max(1, size // longest)) for size, n in fitting.items())
    least = max(0, -(-(tokens - free) // capacity), -(-(count - room) // (capacity // min(left))))
    enough = -(-count // (capacity // longest))
    return enough if enough <= least + spare else least


def place_items(items: DataFrame, capacity: int) -> DataFrame:
    """Assign every item (``id``, ``size`` from 1 to ``capacity``) to a sequence: ``item``, ``size``, ``sequence_id``.

    Items over half the capacity open a sequence under their own id. Other
    sequences have negative numbers.
    """
    counts = _counts(items)
    large = F.col("size") > capacity // 2
    placements = [items.where(large).select(F.col("id").alias("item"), "size", F.col("id").alias("sequence_id"))]
    gaps = items.where(large & (F.col("size") < capacity)).select(
        F.col("id").alias("sequence_id"), (capacity - F.col("size")).alias("size"))
    gap_counts = {capacity - size: n for size, n in counts.items() if capacity // 2 < size < capacity}
    sequences = sum(n for size, n in counts.items() if size > capacity // 2)
    opened, written = 0, []
    edges = sorted({capacity // f for f in FRACTIONS} | {capacity >> n for n in range(4, capacity.bit_length() + 1)},
                   reverse=True)
    for most, least in zip(edges, edges[1:], strict=False):
        waiting = {size: n for size, n in counts.items() if least < size <= most}
        rest = items.where((F.col("size") > least) & (F.col("size") <= most)).select("id", "size")
        while waiting:
            longest, shortest = max(waiting), min(waiting)
            new = _to_open(waiting, gap_counts, capacity, max(1, int(SPARE * (sequences + opened))))
            if new:
                gaps = gaps.unionByName(items.sparkSession.range(-opened - new, -opened).select(
                    F.col("id").alias("sequence_id"), F.lit(capacity).cast("long").alias("size")))
                gap_counts[capacity] = gap_counts.get(capacity, 0) + new
                opened += new
            # A gap that holds several items of this round is offered in as many equal parts.
            parts = F.greatest(F.floor(F.col("size") / longest), F.lit(1))
            slots = gaps.where(F.col("size") >= shortest).select(
                F.col("sequence_id").alias("id"), F.floor(F.col("size") / parts).alias("size"),
                F.explode(F.sequence(F.lit(1), parts))).drop("col")
            n_slots = sum(n * max(1, size // longest) for size, n in gap_counts.items() if size >= shortest)
            matched, beyond = match_round(rest, slots, sum(waiting.values()) + n_slots)
            placed = matched.where("slot IS NOT NULL").select("item", "size", F.col("slot").alias("sequence_id"))
            placements.append(placed)
            rest = matched.where("slot IS NULL").select(F.col("item").alias("id"), "size")
            waiting = _largest(waiting, beyond)
            gaps = stored(gaps.unionByName(placed.select("sequence_id", (-F.col("size")).alias("size")))
                          .groupBy("sequence_id").agg(F.sum("size").alias("size")).where("size > 0"), "packing-gaps")
            release(*written)
            written = [gaps]
            gap_counts = _counts(gaps)
    release(*written)
    return reduce(DataFrame.unionByName, placements)


def pack_documents(documents: DataFrame, capacity: int = 1024, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns the pieces of ``cut_documents`` with ``sequence_id`` and ``offset``;
    the offsets of a sequence leave no gap from 0 on. Repeated rows are packed
    each; other columns aren't read; an empty table gives no pieces. A trainer
    needs the token ``ids`` as well, which ``with_ids`` adds; a sequence is its
    pieces' ids in the order of their offsets.
    """
    pieces = stored(cut_documents(documents, capacity, folder, with_ids).withColumn("item", F.monotonically_increasing_id()),
                    "pieces")
    placed = place_items(pieces.select(F.col("item").alias("id"), F.col("length").alias("size")), capacity)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "item").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = placed.withColumn("offset", F.sum("size").over(before) - F.col("size")).drop("size")
    return pieces.join(offsets, "item").drop("item")
