"""Repair of conversations. All turns are made up for the tests."""

import itertools
import random
import re

from scoopline.llm import chat


def cheapest(roles):
    """Cost of the cheapest repair, over all sequences of states."""
    best = chat.NEVER
    for states in itertools.product(range(4), repeat=len(roles)):
        path = (chat.START, *states)
        best = min(best, sum(int(chat.stretch_costs([role])[a][b]) for role, a, b in zip(roles, path, states)))
    return best


def test_stretches_in_a_row_cost_as_much_as_all_paths():
    import numpy as np
    rng = random.Random(4)
    for _ in range(40):
        roles = np.array([rng.randrange(4) for _ in range(rng.randint(1, 5))])
        cut = rng.randint(0, len(roles) - 1)
        whole = chat.stretch_costs(roles)
        assert int(whole[chat.START].min()) == cheapest(roles)
        if cut:
            parts = chat.combine(chat.stretch_costs(roles[:cut]), chat.stretch_costs(roles[cut:]))
            assert (parts[chat.START] == whole[chat.START]).all()


def repaired(spark, turns):
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr(
        "*", "'x' AS position", "'x' AS action", "'x' AS state")
    rows = chat.repair_conversations(table).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r.conv_id, r.position)):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
    return rows, texts


def test_every_repaired_conversation_alternates_and_keeps_all_texts(spark):
    rng = random.Random(6)
    roles = ["system", "user", "assistant", "Human", "bot", None, "tool"]
    turns = [(c, t, rng.choice(roles), rng.choice([f"text{c}.{t}.", None, ""])) for c in range(80)
             for t in range(rng.randint(1, 12))]
    turns += [(200, None, "user", "first"), (200, 1, "user", "same"), (200, 1, "user", "same")]
    rows, texts = repaired(spark, turns + [(None, 1, "user", "nobody's")])
    assert len(rows) == len(turns)
    for conv_id, text in texts.items():
        order = re.findall(r"<\|im_start\|>(\w+)", text)
        spoken = order[1:] if order[0] == "system" else order
        assert spoken == (["user", "assistant"] * len(spoken))[:len(spoken)]
        assert text.count(chat.OPEN) == text.count(chat.CLOSE) == len(order)
    for conv_id, _, _, text in turns:
        assert (text or "") in texts[conv_id]


def test_legal_conversations_stay_as_they_are(spark):
    _, texts = repaired(spark, [(1, 2, "assistant", "Hello."), (1, 1, "user", "Hi")])
    assert texts[1] == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    assert repaired(spark, [])[0] == []
