import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scoopline.llm import conversation_tree as module
from scoopline.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows, more=()):
    turns = defaultdict(list, {i: [] for i in more})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for *_, role, text in sorted(t, key=lambda x: x[:2])) for c, t in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    out, below = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        own = [below[c] for c in children[prefix]]
        leaves = sum(x[0] for x in own) or 1
        saved = sum(x[1] for x in own) + (len(members[prefix]) - 1) * (len(prefix[-1][1].split()) if prefix else 0)
        below[prefix] = leaves, saved
        ended = sorted(c for c in members[prefix] if len(paths[c]) == len(prefix))
        out[min(members[prefix]), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(children[prefix]), leaves, saved,
            hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest())
    return out


def found(table, conversations=None):
    rows = conversation_tree(table, conversations).collect()
    out = {(r.conv_id, r.depth): tuple(r[c] for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
           for r in rows}
    assert len(out) == len(rows)
    return out


def random_turns(seed):
    """Made-up chats from a few phrases, so that many share their openings; some are copies, some very long."""
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(100000), 400):
        length = rng.choice([1, 2, 3, 5, 5, 5, 90])
        same = rng.random() < 0.4
        for turn in range(length):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", "good day to you" if same else rng.choice(["yes", "no way", ""])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_tree(spark, seed, monkeypatch):
    # Many short stretches, so that nodes reach over several of them.
    monkeypatch.setattr(module, "STRETCH_TURNS", 200)
    monkeypatch.setattr(module, "IDS_PER_TEXT", 3000)
    rows = random_turns(seed)
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("key", "depth", "path", "part", "n_convs")})
    assert found(table) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (None, 0, "user", "lost"),
            (3, 0, "user", "first"), (3, 0, "user", "first"), (4, 0, "user", "word " * 50000), (-5, 0, "user", "a\tb\nc d")]
    more = spark.createDataFrame([(1,), (9,), (9,), (10,), (None,)], "conv_id long")
    got = found(spark.createDataFrame(rows, SCHEMA), more)
    want = expected([r if r[0] != -5 else (-5, 0, "user", "a b c-d") for r in rows], [9, 10])
    assert got == want


def test_no_conversations(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == {}
    assert found(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,)], "conv_id long")) == expected([], [3])
