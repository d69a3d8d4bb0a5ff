"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np

from cardlake.llm import hard_negatives
from cardlake.llm.hard_negatives import mine, score_bounds, segment_summary


def test_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-200, 200, (40, 10)), np.concatenate([rng.integers(-9, 9, (40, 10)), np.full((1, 10), 7)])
    for size in (1, 3, 4, 16):
        low, high = score_bounds(segment_summary(a, size), segment_summary(b, size))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
        if size == 1:  # segments of one entry leave no room
            assert np.abs(high - low).max() < 1e-2


def expected(rows, anchor):
    grid = [(i, label, tuple(np.floor(np.array(v) * 256).astype(int))) for i, v, label in rows]
    out = []
    for a, label, x in (r for r in grid if anchor(r[0])):
        scored = sorted((-int(np.dot(x, y)), i, kind) for i, kind, y in grid)
        for p, i, kind in [s for s in scored if s[2] == label and s[1] != a][:5]:
            near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, i, rank + 1, s[1], -p, -s[0]) for rank, s in enumerate(near)]
    return sorted(out)


def test_rows_equal_the_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20)) * 0.4
    rows = [(i, [float(c) for c in centres[i % 4] + rng.normal(size=20) * 0.5], int(rng.integers(0, 4))) for i in range(600)]
    rows += [(i, rows[3][1], i % 2) for i in range(600, 900)]  # many ties
    rows += [(900, [0.0] * 20, 1), (910, [-c for c in rows[3][1]], 0)]
    odd = [(920, None, 1), (930, rows[0][1], None), (940, [float("nan")] * 20, 1), (950, [0.5] * 19, 1), (None, rows[0][1], 1), (960, [None] * 20, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, rank string").repartition(6)
    out = mine(table, table.vec_id % 10 == 0)
    assert sorted(map(tuple, out.collect())) == expected([(i, np.float32(v), k) for i, v, k in rows], lambda i: i % 10 == 0)


def test_tables_without_rows_or_anchors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine(empty, empty.vec_id == 1).collect() == []
    alone = spark.createDataFrame([(1, [1.0, 2.0], 3)], empty.schema)
    assert mine(alone, alone.vec_id == 1).collect() == [] and mine(alone, alone.vec_id == 2).collect() == []
