"""Suggested strangers against a plain count of shared neighbours."""

import random
from collections import Counter

import pytest

from relgraph.operators.suggestions import suggestions
from tests.moved import shuffled_rows


def plain_suggestions(ties, k):
    near = {}
    for a, b in ties:
        near.setdefault(a, set()).add(b)
    found = set()
    for a, friends in near.items():
        common = Counter(c for b in friends for c in near[b] if c != a and c not in friends)
        best = sorted(common.items(), key=lambda x: (-x[1], x[0]))[:k]
        found |= {(a, i + 1, b, n) for i, (b, n) in enumerate(best)}
    return found


def both_ways(links):
    return sorted({p for a, b in links if a != b for p in ((a, b), (b, a))})


@pytest.mark.parametrize("seed, hub_degree", [(1, 4), (2, 8), (3, 12), (4, 1000)])
def test_suggestions_equal_a_plain_count(spark, seed, hub_degree):
    rng = random.Random(seed)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    # Three popular members, two of whom know each other.
    links += [(h, i) for h, share in ((7, 0.7), (30, 0.5), (59, 0.3)) for i in range(60) if rng.random() < share] + [(7, 30)]
    ties = both_ways(links)
    found = suggestions(spark.createDataFrame(ties, "src long, dst long"), 3, hub_degree)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_suggestions(ties, 3)


def test_one_very_popular_member_does_not_pair_all_friends(spark):
    ties = both_ways([(0, i) for i in range(1, 30_001)] + [(i, i + 1) for i in range(1, 2000, 2)])
    found = suggestions(spark.createDataFrame(ties, "src long, dst long"), 2, 100)
    rows = {r.id: [] for r in found.select("id").distinct().collect()}
    for r in found.where("id < 5 or id > 29998").orderBy("id", "rank").collect():
        rows[r.id].append((r.suggested_id, r.common))
    assert 0 not in rows and len(rows) == 30_000
    assert rows[1] == [(3, 1), (4, 1)] and rows[3] == [(1, 1), (2, 1)] and rows[30_000] == [(1, 1), (2, 1)]


def test_no_ties_no_suggestions(spark):
    assert suggestions(spark.createDataFrame([], "src long, dst long")).isEmpty()


def test_two_friends_of_a_member_are_not_moved_as_a_row(spark):
    # 20 groups of 100 around one member each: 99,000 pairs with a common friend.
    ties = both_ways([(g, 100 * (g + 1) + i) for g in range(20) for i in range(100)])
    found = suggestions(spark.createDataFrame(ties, "src long, dst long"), 2)
    assert 4000 < shuffled_rows(found) < 20_000


def test_ids_beyond_four_bytes(spark):
    ties = both_ways([(2**40, 5), (5, -(2**35)), (5, 7)])
    found = suggestions(spark.createDataFrame(ties, "src long, dst long"), 3)
    assert {tuple(r) for r in found.collect()} == plain_suggestions(ties, 3)
