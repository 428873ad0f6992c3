"""Basket analysis against brute-force counting over the same baskets."""

import itertools
from collections import Counter

from comtam.plans import baskets
from comtam.plans.star import published_star


def _brute(sets, min_count):
    counts = Counter()
    for b in sets:
        for k in range(1, len(b) + 1):
            counts.update(itertools.combinations(sorted(b), k))
    return {c: n for c, n in counts.items() if n >= min_count}


def test_itemsets_rules_and_pairs_match_brute_force(spark, sf_small):
    star = published_star(spark, sf_small)
    sets = [set(r.items) for r in baskets.baskets(star).collect()]
    n = len(sets)
    brute = _brute(sets, baskets.MIN_SUPPORT * n)
    got = {tuple(r.items): r.baskets for r in baskets.frequent_itemsets(star).collect()}
    assert got == brute

    rules = {(tuple(r.antecedent), r.consequent): r for r in baskets.association_rules(star).collect()}
    expected = {}
    for s, count in brute.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = count / brute[x]
            if conf >= baskets.MIN_CONFIDENCE:
                expected[(x, y)] = (count / n, conf, conf / (brute[(y,)] / n))
    assert set(rules) == set(expected)
    for k, (support, conf, lift) in expected.items():
        r = rules[k]
        assert abs(r.support - support) < 1e-9 and abs(r.confidence - conf) < 1e-9 and abs(r.lift - lift) < 1e-9

    pairs = {(r.product_a, r.product_b): r.orders for r in baskets.product_pair_counts(star).collect()}
    assert pairs == {c: v for c, v in _brute(sets, 1).items() if len(c) == 2}
