from __future__ import annotations

import random

from hostlens.llm.components import connected_components


def reachable(links):
    """Smallest node of each node's component, by walking the links."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in least:
                least[n] = start
                todo += near[n]
    return least


def test_components_match_a_walk(spark):
    r = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(200, i) for i in range(201, 260)]
    links = chain + star + [(r.randint(300, 360), r.randint(300, 360)) for _ in range(45)] + [(5, 5)]
    links += [(b, a) for a, b in links[:20]]
    df = spark.createDataFrame([*links, (None, 1), (1, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = {n: c for n, c in reachable([x for x in links if x[0] != x[1]]).items() if n != c}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
