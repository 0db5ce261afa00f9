import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from scoopline.llm import packing
from scoopline.llm.lengths import context_limits, length_histogram, length_quantiles, truncated_totals
from scoopline.llm.packing import pack_documents, place_items
from scoopline.llm.tokens import TOKENIZER_FILE, tokenizer_dir
from tests.llm.tables import documents, stored_tables


def texts():
    rng = random.Random(3)
    words = ["tree", " a", "é", "😀", "  ", "\n", "12", "...", "don't", "Straße", "<|endoftext|>"]
    return ["".join(rng.choice(words) for _ in range(rng.choice([1, 5, 20, 60, 200]))) for _ in range(300)] + [None, ""]


def token_ids(rows):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir()}/{TOKENIZER_FILE}")
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in rows]


def test_every_limit_equals_a_plain_count(spark):
    rows = texts()
    lengths = [len(ids) for ids in token_ids(rows)]
    histogram = length_histogram(documents(spark, list(enumerate(rows))))
    limits = context_limits(histogram)
    got = {r.n_tokens: r for r in limits.collect()}
    assert set(got) == set(lengths)
    for limit, r in got.items():
        assert r.documents == lengths.count(limit)
        assert r.documents_at_least == sum(n >= limit for n in lengths)
        assert r.tokens_at_least == sum(n for n in lengths if n >= limit)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert r.lost_tokens == sum(max(n - limit, 0) for n in lengths)
        assert abs(r["quantile"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    assert list(truncated_totals(histogram, [7, 10**6]).first()) == [sum(min(n, 7) for n in lengths), sum(lengths)]
    assert length_quantiles(limits, [0.5]).first()[0] == sorted(lengths)[(len(lengths) - 1) // 2]


def test_no_lengths(spark):
    assert context_limits(length_histogram(documents(spark, []))).count() == 0


def test_pieces_hold_every_token_and_fill_sequences(spark):
    rows, capacity = texts(), 64
    table = documents(spark, list(enumerate(rows)))
    pieces = pack_documents(table, capacity).collect()
    for doc_id, ids in enumerate(token_ids(rows)):
        ids = [*ids, 2]
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        assert len(mine) == -(-len(ids) // capacity)
        place = 0
        for number, p in enumerate(mine):
            assert (p.piece, p.start) == (number, place)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[place:place + p.length], dtype="<u4").tobytes())
            place += p.length
        assert place == len(ids)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    least = -(-sum(p.length for p in pieces) // capacity)
    assert len(sequences) <= 1.05 * least + 1


def test_repeated_rows_are_packed_each(spark):
    pieces = pack_documents(documents(spark, [(1, "same"), (1, "same"), (None, None)]), 64).collect()
    assert len(pieces) == 3
    assert len({(p.sequence_id, p.offset) for p in pieces}) == 3
    assert pack_documents(documents(spark, []), 64).count() == 0


@pytest.mark.parametrize("sizes", [[1], [9], [35], [70], [1, 16], range(1, 71), [*range(1, 71), 700, 1024]])
def test_short_items_fill_long_sequences(spark, sizes):
    capacity, rng = 1024, random.Random(5)
    drawn = [rng.choice(sizes) for _ in range(6000)]
    placed = place_items(spark.createDataFrame(list(enumerate(drawn)), "id long, size long"), capacity).collect()
    assert sorted((p.item, p.size) for p in placed) == list(enumerate(drawn))
    used = {}
    for p in placed:
        used[p.sequence_id] = used.get(p.sequence_id, 0) + p.size
    assert max(used.values()) <= capacity
    if len(sizes) == 1:
        assert len(used) == -(-len(drawn) // (capacity // sizes[0]))
    elif max(sizes) <= 70:
        assert len(used) <= 1.01 * sum(drawn) / capacity + 2


def test_only_pieces_and_their_places_stay_on_disk(spark):
    before = stored_tables(spark)
    items = spark.createDataFrame([(i, 1 + i % 70) for i in range(500)], "id long, size long")
    placed = place_items(items, 128)
    assert {name.rsplit("-", 1)[0] for name in stored_tables(spark) - before} == {"packing-round"}
    assert placed.count() == 500


def test_pieces_are_handed_on_a_few_documents_at_a_time():
    class Documents:
        """Gives the function that Spark would run on the batches."""

        def select(self, *_):
            return self

        def mapInPandas(self, cut, _):
            return cut

    batch = pd.DataFrame({"doc_id": range(1000), "text": ["some words"] * 1000})
    parts = list(packing.cut_documents(Documents(), 8, with_ids=True)(iter([batch])))
    assert max(map(len, parts)) <= packing.DOCUMENTS_AT_ONCE
    assert [i for part in parts for i in part["doc_id"]] == list(range(1000))
