import random

from scoopline.llm import decontamination
from scoopline.llm.decontamination import edit_budget, find_leaks, remove_leaks
from tests.llm.tables import documents


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` closest to it."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
    return min(row)


def prose(rng, n):
    return "".join(rng.choice("abcdefghij klmnopé") for _ in range(n))


def edited(rng, text, edits):
    characters = list(text)
    for _ in range(edits):
        place = rng.randrange(len(characters))
        characters[place:place + 1] = rng.choice([[], ["Z"], [characters[place], "Z"]])
    return "".join(characters)


def test_leaks_equal_edit_distances_over_whole_texts(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.choice([40, 90, 160]))) for i in range(8)]
    rows = []
    for i, item in items:
        for edits in (0, 2, len(item) // 12, len(item) // 8, len(item) // 4):
            rows.append((len(rows), prose(rng, rng.randint(0, 200)) + edited(rng, item, edits) + prose(rng, 50)))
    rows += [(500, None), (501, ""), (502, items[0][1][:30])]
    want = set()
    for doc_id, text in rows:
        for item_id, item in items:
            edits = fewest_edits(item, text or "")
            if edits <= edit_budget(len(item)):
                want.add((doc_id, item_id, edits))
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), items[0]], "item_id long, text string")
    got = [(r.doc_id, r.item_id, r.edits) for r in find_leaks(documents(spark, rows), benchmark).collect()]
    assert set(got) == want
    assert len(want) >= 24


def test_only_leaking_documents_go(spark):
    item = "which of these rivers is the longest one in the whole country"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    table = documents(spark, [(1, "before " + item), (2, "clean text about rivers"), (3, None), (3, None)])
    kept = remove_leaks(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 3]
    assert remove_leaks(table, benchmark.limit(0)).count() == 4
    assert remove_leaks(table.limit(0), benchmark).count() == 0


def test_short_items_and_a_benchmark_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_CHARACTERS", 20)
    items = [(1, "kiwi 7"), (2, "é"), (3, "a whole sentence of the benchmark"), (4, "kiwi 7"), (5, "another one of its sentences")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = documents(spark, [(1, "two kiwi 7 times"), (2, "kiwi  7"), (3, "café and a whole sentence of the benchmark"), (4, None)])
    assert {tuple(r) for r in find_leaks(table, benchmark).collect()} == {(1, 1, 0), (1, 4, 0), (3, 2, 0), (3, 3, 0)}
    assert sorted(r.doc_id for r in remove_leaks(table, benchmark).collect()) == [2, 4]
