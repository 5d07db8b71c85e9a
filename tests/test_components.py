"""Connected components against a union-find over the same links."""

from __future__ import annotations

import random

import pytest

from quire.operators import components


def smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(parent) if top(x) != x}


@pytest.mark.parametrize("small", [10_000, 3])
def test_roots_of_random_links_a_chain_and_a_hub(spark, monkeypatch, small):
    monkeypatch.setattr(components, "BROADCAST_ROWS", small)
    r = random.Random(5)
    links = [(r.randrange(200), r.randrange(200)) for _ in range(120)]
    links += [(i, i + 1) for i in range(300, 340)] + [(999, i) for i in range(400, 500)] + [(7, 7), (999, 400), (400, 999)]
    found = components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["root"] for row in found} == smallest_reachable(links)


def test_no_links(spark):
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).isEmpty()
