"""Association rules against a count of all sets of products."""

import random
from itertools import combinations

import pytest

from scoopline.operators.associations import association_rules, product_baskets
from tests.tables import build


def expected(baskets, min_support, min_confidence):
    held = {}
    for basket in baskets:
        for n in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), n):
                held[items] = held.get(items, 0) + 1
    rules = set()
    for items, n in held.items():
        for consequent in items if len(items) > 1 else ():
            antecedent = tuple(i for i in items if i != consequent)
            confidence = n / held[antecedent]
            if n / len(baskets) >= min_support and confidence >= min_confidence:
                rules.add((",".join(map(str, antecedent)), consequent, n, n / len(baskets), confidence,
                           confidence / (held[consequent,] / len(baskets))))
    return rules


@pytest.mark.parametrize(("min_support", "min_confidence"), [(0.01, 0.1), (0.05, 0.5), (0.001, 0.0)])
def test_every_rule_of_any_length(spark, min_support, min_confidence):
    rng = random.Random(3)
    baskets = [set(rng.sample(range(1, 13), rng.randint(1, 4))) for _ in range(180)] + [{1, 2, 3, 10, 11, 12}] * 18 + [{4, 5}] * 2
    # Copies of lines, several flavors and products outside the catalog change nothing.
    lines = [(t, p, f, 1, 5, None) for t, basket in enumerate(baskets) for p in basket for f in rng.choice([[1], [1, 1, 2]])]
    lines += [(500 + i, 99, 1, 1, 5, None) for i in range(30)] + [(0, 98, 1, 1, 5, None)]
    t = build(spark, products=[(p, "Premium", 1, 2, None) for p in range(1, 13)], ticket_lines=lines)
    got = [tuple(r) for r in association_rules(product_baskets(t.ticket_lines, t.products), min_support, min_confidence).collect()]
    want = expected(baskets, min_support, min_confidence)
    assert max(rule[0].count(",") for rule in want) >= 3
    assert {r[:5] for r in got} == {r[:5] for r in want} and len(got) == len(want)
    assert sorted(r[5] for r in got) == pytest.approx(sorted(r[5] for r in want))


def test_no_baskets(spark):
    t = build(spark)
    assert association_rules(product_baskets(t.ticket_lines, t.products)).count() == 0
