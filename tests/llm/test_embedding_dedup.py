"""Embedding near duplicates against all cosines."""

from __future__ import annotations

import math

import numpy as np

from vitrine.llm.embedding_dedup import embedding_components, most_different


def brute_force(rows: list[tuple], cosine: float = 0.93) -> dict[int, tuple]:
    """``(n_links, component_id)`` of every vector, from all pairs of a label."""
    links: dict[int, set[int]] = {i: set() for i, _, _ in rows}
    labels: dict = {}
    for i, v, label in rows:
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            labels.setdefault((label, len(v)), []).append((i, np.array(v, dtype=np.float64)))
    for members in labels.values():
        unit = np.stack([v / np.linalg.norm(v) for _, v in members])
        for a, b in np.argwhere(np.triu(unit @ unit.T >= cosine, 1)).tolist():
            links[members[a][0]].add(members[b][0])
            links[members[b][0]].add(members[a][0])
    found: dict[int, int] = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in found:
                found[j] = i
                todo += links[j]
    return {i: (len(links[i]), found[i]) for i in links}


def test_tables_equal_brute_force(spark, sf0001, odd):
    for folder in (sf0001, odd, sf0001.replace("sf0.001", "sf0.1")):
        table = spark.read.parquet(f"{folder}/embeddings.parquet")
        expected = brute_force([(r.vec_id, r.embedding, r.label) for r in table.collect()])
        got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_components(table).collect()}
        assert got == expected


def test_made_up_chains_and_odd_vectors(spark):
    draw = np.random.default_rng(6)
    rows: list[tuple] = [
        (9000, None, 1), (9001, [], 1), (9002, [0.0] * 32, 1), (9003, [1.0, None] * 16, 1), (9004, [float("nan")] * 32, 1),
        (9005, [float("inf")] * 32, 1), (9006, [1.0] * 32, None), (9007, [1.0] * 32, 1), (9008, [3.0] * 32, 1), (9009, [1.0] * 16, 1),
    ]
    for _ in range(150):
        v = draw.normal(size=32)
        label = int(draw.integers(3))
        for _ in range(int(draw.integers(1, 12))):
            rows.append((len(rows), v.astype(np.float32).tolist(), label))
            v = v + draw.normal(size=32) * draw.choice([0, 0.2, 0.38])
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, component_id string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_components(table).collect()}
    assert got == brute_force(rows)
    assert embedding_components(table.limit(0)).count() == 0


def test_short_vectors_and_other_thresholds(spark):
    draw = np.random.default_rng(8)
    sizes = [1, 2, 3, 4, 5, 6, 7, 8, 9, 12]
    rows = [(i, draw.normal(size=sizes[i % len(sizes)]).tolist(), 1) for i in range(3_000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for cosine in (0.93, 0.8):
        got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_components(table, cosine).collect()}
        assert got == brute_force(rows, cosine)


def test_sketches_leave_room_for_every_threshold():
    assert most_different(1.0) == 0
    assert most_different(0.93) < most_different(0.5) < 128
