"""Benchmark passages in training texts, found by the q-gram lemma and checked by alignment.

A text region that equals a benchmark item up to k edits shares at least
m + 1 - q * (k + 1) of the item's m + 1 - q character q-grams, all on nearby
diagonals (place in the text minus place in the item). So shared q-grams are
counted in overlapping bands of diagonals, and only bands that reach this number
are aligned. No region within the edit budget is missed. Items shorter than a q-gram
allow no edit and are searched for as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.llm.storage import stored

Q = 8
# Edits allowed per character of an item.
EDIT_RATE = 0.1
# Characters of benchmark text per broadcast index; a larger benchmark is split over several.
INDEX_CHARACTERS = 4_000_000
_TABLE_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def _qgrams(characters: np.ndarray) -> np.ndarray:
    """Every run of eight characters as one integer of their low bytes; equal runs give equal integers."""
    one = characters.astype(np.uint8).astype(np.uint16)
    two = (one[:-1] | one[1:] << 8).astype(np.uint32)
    four = (two[:-2] | two[2:] << 16).astype(np.uint64)
    return four[:-4] | four[4:] << np.uint64(32)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def edit_budget(length: int, rate: float = EDIT_RATE) -> int:
    """Edits allowed for an item of ``length`` characters: the rate, as far as the lemma leaves shared q-grams."""
    return min(int(rate * length), length // Q - 1)


def banded_distance(item: np.ndarray, text: np.ndarray, first: int, last: int, most: int) -> int:
    """Fewest edits between ``item`` and any part of ``text`` on the diagonals ``first`` to ``last``.

    Stops where more than ``most`` edits are certain, and returns a larger number then.
    """
    width, nothing = last - first + 1, 1 << 31
    region = np.full(width + item.size, nothing, dtype=np.uint32)
    inside = text[max(0, first):first + region.size]
    region[max(0, -first):max(0, -first) + inside.size] = inside
    changed = np.lib.stride_tricks.sliding_window_view(region, width)[:item.size] != item[:, None]
    # row[d] is the distance on diagonal first + d, less d, so that a running minimum adds skipped characters.
    steps = np.arange(width)
    row = np.append(-steps, nothing).astype(np.int64)
    for i in range(item.size):
        np.minimum.accumulate(np.minimum(row[:-1] + changed[i], row[1:] + 2), out=row[:-1])
        if i % 16 == 15 and (row[:-1] + steps).min() > most:
            return most + 1
    return int((row[:-1] + steps).min())


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of some benchmark items, ready to be looked up."""

    ids: list
    texts: list[str]
    items: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    present: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    short: ahocorasick.Automaton | None


def build_index(items: list[tuple[int, str]], rate: float = EDIT_RATE) -> PassageIndex:
    """Index ``items`` (id, text); null and empty ones are left out."""
    short: dict[str, list[int]] = {}
    for i, t in items:
        if t and len(t) < Q:
            short.setdefault(t, []).append(i)
    automaton = ahocorasick.Automaton() if short else None
    for t, ids in short.items():
        automaton.add_word(t, ids)
    if short:
        automaton.make_automaton()
    kept = [(i, _characters(t)) for i, t in items if t and len(t) >= Q]
    texts = [t for _, t in kept]
    sizes = np.array([t.size for t in texts], dtype=np.int64)
    budgets = np.array([edit_budget(n, rate) for n in sizes], dtype=np.int64)
    grams = np.concatenate([_qgrams(t) for t in texts]) if texts else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(texts)), sizes - Q + 1)
    places = np.concatenate([np.arange(n - Q + 1) for n in sizes]) if texts else np.zeros(0, np.int64)
    order = np.argsort(grams, kind="stable")
    distinct, starts = np.unique(grams[order], return_index=True)
    present = np.zeros(1 << _TABLE_BITS, dtype=bool)
    present[_slots(grams)] = True
    return PassageIndex([i for i, _ in kept], [t for _, t in items if t and len(t) >= Q], texts, budgets, sizes + 1 - Q * (budgets + 1), present,
                        distinct, np.append(starts, grams.size), owners[order], places[order], automaton)


def find_passages(text: str | None, index: PassageIndex) -> list[dict]:
    """Items of ``index`` that ``text`` holds within their edit budget, with the fewest edits found."""
    short = {i for _, ids in index.short.iter(text) for i in ids} if text and index.short else ()
    return [{"item_id": i, "edits": 0} for i in sorted(short)] + _long_passages(text, index)


def _long_passages(text: str | None, index: PassageIndex) -> list[dict]:
    if not text or len(text) < Q or not index.items:
        return []
    characters = _characters(text)
    grams = _qgrams(characters)
    at = np.flatnonzero(index.present[_slots(grams)])
    if at.size < index.needed.min():
        return []
    rank = np.searchsorted(index.grams, grams[at])
    same = index.grams[np.minimum(rank, index.grams.size - 1)] == grams[at]
    at, rank = at[same], rank[same]
    if at.size < index.needed.min():
        return []
    low, counts = index.starts[rank], index.starts[rank + 1] - index.starts[rank]
    shared = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    owners = index.owners[shared]
    diagonals = np.repeat(at, counts) - index.places[shared]
    # Bands of twice the budget, one budget apart: any match lies whole in one of them.
    strides = index.budgets[owners] + 1
    bands = (diagonals + (1 << 30)) // strides
    keys = np.concatenate((owners << 32 | bands, owners << 32 | (bands - 1)))
    keys, counts = np.unique(keys, return_counts=True)
    found: dict[int, int] = {}
    for key in keys[counts >= index.needed[keys >> 32]].tolist():
        owner, band = key >> 32, key & 0xFFFFFFFF
        stride = int(index.budgets[owner]) + 1
        first = band * stride - (1 << 30)
        last = first + 2 * stride - 1
        item = index.items[owner]
        if found.get(owner) == 0 or index.texts[owner] in text[max(0, first):last + item.size]:
            found[owner] = 0
            continue
        edits = banded_distance(item, characters, first, last, int(index.budgets[owner]))
        if edits <= index.budgets[owner]:
            found[owner] = min(edits, found.get(owner, edits))
    return [{"item_id": index.ids[owner], "edits": edits} for owner, edits in sorted(found.items())]


def _indexes(benchmark: DataFrame, rate: float) -> Iterator[tuple[Broadcast, bool]]:
    """The index of one part of ``benchmark`` after another, and whether it is the only one.

    One part at a time is in the driver's memory and broadcast: of several, each
    is released before the next one is made.
    """
    context = benchmark.sparkSession.sparkContext
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = -(-size // INDEX_CHARACTERS)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        shared = context.broadcast(build_index([tuple(r) for r in rows.collect()], rate))
        yield shared, parts == 1
        if parts > 1:
            shared.destroy()


def _held(text: Column, index: Broadcast) -> Column:
    """The items of ``index`` that a text holds, as an array of (item_id, edits)."""
    @F.pandas_udf("array<struct<item_id:bigint,edits:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([find_passages(t, index.value) for t in texts], dtype=object)

    return find(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every document that holds an item of ``benchmark`` (``item_id``, ``text``).

    Clean documents have no row. Null and empty texts hold nothing, on either
    side. A benchmark of several parts is searched for part by part, and each
    part's leaks are stored.
    """
    found = documents.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("int").alias("edits")).limit(0)
    for index, only in _indexes(benchmark, rate):
        leaks = documents.select("doc_id", F.explode(_held(F.col("text"), index)).alias("leak")).select(
            "doc_id", "leak.item_id", "leak.edits")
        if only:
            return leaks
        found = found.unionByName(stored(leaks, "benchmark-leaks"))
    return found


def remove_leaks(documents: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """``documents`` without those that hold a benchmark item; see :func:`find_leaks`."""
    for index, only in _indexes(benchmark, rate):
        documents = documents.where(F.size(_held(F.col("text"), index)) == 0)
        if not only:
            documents = stored(documents, "without-leaks")
    return documents
