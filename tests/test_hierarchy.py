"""Test pointer-doubling hierarchy traversal against a naive parent-by-parent traversal."""

import random

import pytest

from martwright.operators import hierarchy
from tests.support import to_multiset, frame


@pytest.fixture(scope="module")
def parents():
    """Build a child-to-parent map with a long chain, a star, random trees and cycles of several lengths with tails."""
    rng = random.Random(7)
    edges = {f"chain{n}": f"chain{n - 1}" if n else None for n in range(130)}
    edges |= {f"star{n}": "chain3" for n in range(100)}
    edges |= {
        f"tree{n}": f"tree{rng.randrange(n)}" if n > 3 else None for n in range(60)
    }
    for length in (1, 2, 3, 8):
        edges |= {
            f"ring{length}.{n}": f"ring{length}.{n - 1 if n else length - 1}"
            for n in range(length + 5)
        }
    return edges


def get_ancestor_path(parents, member):
    """Return the path from a member to its root, inclusive, or None if it reaches a cycle."""
    path = [member]
    while parents[path[-1]]:
        if parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return path


def test_deduplicate_parents_keeps_min_parent_and_includes_all_ids(spark):
    edges = [("a", "C99"), ("a", "C100"), ("a", None), (None, "b"), (None, None)]
    members_df = hierarchy.deduplicate_parents(
        frame(spark, edges, "child string, parent string"), "child", "parent"
    )
    assert dict(members_df.collect()) == {
        "a": "C100",
        "b": None,
        "C99": None,
        "C100": None,
    }


def test_find_roots_converges_in_logarithmic_iterations(spark, parents, monkeypatch):
    materialized_dfs = []
    materialize = hierarchy.materialize
    monkeypatch.setattr(
        hierarchy,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    roots_df = hierarchy.find_roots(
        frame(spark, list(parents.items()), "member string, parent string")
    )

    paths = {member: get_ancestor_path(parents, member) for member in parents}
    assert to_multiset(roots_df) == to_multiset(
        [
            (m, path[-1], len(path) - 1) if path else (m, None, None)
            for m, path in paths.items()
        ]
    )
    assert len(materialized_dfs) <= 10


def test_subtree_totals(spark, parents):
    values = {member: index % 7 - 2 for index, member in enumerate(parents)}
    expected = {}
    for member in parents:
        for distance, ancestor in enumerate(get_ancestor_path(parents, member) or []):
            size, height, total = expected.get(ancestor, (0, 0, 0))
            expected[ancestor] = size + 1, max(height, distance), total + values[member]

    rows = [(member, parent, values[member]) for member, parent in parents.items()]
    totals_df = hierarchy.aggregate_subtrees(
        frame(spark, rows, "member string, parent string, value int"), "value"
    )
    assert to_multiset(totals_df) == to_multiset(
        [(member, *metrics) for member, metrics in expected.items()]
    )
