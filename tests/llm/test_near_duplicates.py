import random

import pytest

from scoopline.llm import near_duplicates
from scoopline.llm.components import connected_components
from scoopline.llm.near_duplicates import find_near_duplicates, keep_one_of_each
from tests.llm.tables import documents, stored_tables

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "One two"), (904, "one TWO"), (905, "one")]


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def shingles(text, size):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split() if w]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def mutated_documents(seed):
    """Groups of texts whose members lie on both sides of the similarity limit."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([8, 60, 150]))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 1, " ".join(copy)))
    rng.shuffle(rows)
    return rows + ODD


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_components_equal_all_pairs(spark, size, percent):
    rows = mutated_documents(size)
    sets = {i: shingles(text, size) for i, text in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(ids, links)
    got = find_near_duplicates(documents(spark, rows), size, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), want[i]) for i in ids}
    assert len(got) == len(rows)


def test_one_document_of_each_group_stays_as_it_was(spark):
    text = " ".join(f"word{i}" for i in range(50))
    table = documents(spark, [(3, text), (1, text + " more"), (2, "something else"), (4, None), (5, None)])
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, text + " more"), (2, "something else"), (4, None),
                                                            (5, None)}


def test_no_documents(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)]
    links += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(70)] + [(100, 101), (7, 7)]
    rng.shuffle(links)
    want = smallest_reachable({n for link in links for n in link}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in got} == {(n, root) for n, root in want.items() if n != root}


def test_compared_pairs_grow_with_the_documents(spark, monkeypatch):
    """Form letters: much fixed text and fields of a few values each, so that all are alike and some alike enough."""
    rng = random.Random(3)
    confirm, compared = near_duplicates._confirmed, []

    def counted(pairs, *rest):
        pairs = pairs.cache()
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    totals = []
    for n in (300, 1200):
        letters = []
        for i in range(n):
            words = [f"fixed{j}" for j in range(300)]
            for field in range(18):
                words.insert(field * 17, f"field{field}value{rng.randrange(4)}")
            letters.append((i, " ".join(words)))
        compared.clear()
        found = find_near_duplicates(documents(spark, letters), 3, 85)
        assert found.select("component_id").distinct().count() < n / 10
        totals.append(sum(compared))
    assert totals[1] < 6 * totals[0] and totals[1] < 0.2 * 1200 * 1199 / 2


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(f"word{i}" for i in range(50))
    table = documents(spark, [(4, text), (4, text), (None, text), (9, text), (None, "alone here"), (5, "quite another text")])
    found = {(r.doc_id, r.component_id) for r in find_near_duplicates(table).collect()}
    assert found == {(4, 4), (None, 4), (9, 4), (None, None), (5, 5)}
    assert sorted(keep_one_of_each(table).collect(), key=str) == sorted(
        documents(spark, [(4, text), (None, text), (None, "alone here"), (5, "quite another text")]).collect(), key=str)


def test_only_the_result_and_the_components_stay_on_disk(spark):
    before = stored_tables(spark)
    found = find_near_duplicates(documents(spark, mutated_documents(5)))
    left = [name.rsplit("-", 1)[0] for name in stored_tables(spark) - before]
    assert set(left) == {"near-duplicates", "component-edges"}
    assert found.count() == len(mutated_documents(5))
