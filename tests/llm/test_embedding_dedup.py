from __future__ import annotations

import numpy as np

from hostlens.llm import embedding_dedup
from hostlens.llm.embedding_dedup import near_duplicate_vectors
from test_components import reachable


def check(spark, rows):
    """Compare with all pairs of rows."""
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node long, home int, component string")
    units = {}
    for i, (_, v, *_) in enumerate(rows):
        x = np.array([np.nan if c is None else c for c in v or []], np.float32).astype(float)
        if len(x) and np.isfinite(x).all() and x.any() and rows[i][0] is not None:
            units[i] = x / np.linalg.norm(x)
    links = [(i, j) for i in units for j in units if i < j and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.95]
    least = reachable([(rows[i][0], rows[j][0]) for i, j in links])
    want = sorted((i, sum(n in pair for pair in links), least.get(r[0], r[0])) for n, r in enumerate(rows) if (i := r[0]) is not None)
    got = near_duplicate_vectors(df).collect()
    assert len(got) == len(rows)
    assert sorted((x["vec_id"], x["n_links"], x["component_id"]) for x in got if x["vec_id"] is not None) == want
    assert all(x["kept"] == (x["vec_id"] == x["component_id"]) for x in got)
    return len(links)


def test_matches_all_pairs_over_many_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    r = np.random.default_rng(1)
    centres = r.normal(size=(250, 24))
    vectors = [*centres, *(c + 0.12 * r.normal(size=24) for c in centres[:80]), *(centres[0] + 0.1 * r.normal(size=24) for _ in range(120)), *[centres[1]] * 70]
    assert check(spark, [(i, [float(x) for x in v], 1, 2, 3, "c") for i, v in enumerate(vectors)]) > 5000


def test_links_between_distant_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 60)
    angles = np.radians([*np.linspace(-3, 3, 40), *np.linspace(87, 93, 40), 36.2, 53.8])
    check(spark, [(i, [float(np.cos(a)), float(np.sin(a))], 1, 2, 3, "c") for i, a in enumerate(angles)])


def test_odd_vectors(spark):
    odd = [[1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0], [0.0, 0.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e30, 2e30]]
    rows = [(i, v, None, 0, 0, "c") for i, v in enumerate(odd)] + [(None, [1.0, 2.0], 1, 0, 0, "c"), (0, [1.0, 2.0], 1, 0, 0, "c")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node long, home int, component string")
    got = sorted((x["vec_id"], x["n_links"], x["component_id"], x["kept"]) for x in near_duplicate_vectors(df).where("vec_id is not null").collect())
    assert got[:3] == [(0, 3, 0, True), (0, 3, 0, True), (1, 3, 0, False)] and got[-1] == (9, 3, 0, False)
    assert all(x == (i, 0, i, True) for i, x in enumerate(got[3:-1], 2))
    assert near_duplicate_vectors(df.limit(0)).count() == 0
