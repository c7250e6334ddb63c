"""Mined negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.negatives import Cells, Rows, fit_centres, hard_negatives, mined_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score string, block int"


def expected(rows, anchors, steps=256):
    """All pairs of rows scored; ``rows`` are (vec_id, vector, label)."""
    kept = [(i, np.floor(np.array(v, float) * steps).astype(int), y) for i, v, y in rows]
    want = []
    for a, (i, x, y) in enumerate(kept):
        if i not in anchors:
            continue
        scored = sorted((-int(x @ v), j, z) for b, (j, v, z) in enumerate(kept) if b != a)
        for s, p, _ in [r for r in scored if r[2] == y][:5]:
            inside = [(-t, n) for t, n, z in scored if z != y and 50 * -s <= 100 * -t <= 95 * -s][:3]
            want += [(i, p, rank, n, -s, t) for rank, (t, n) in enumerate(inside, 1)]
    return sorted(want)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(2)
    middles = random.normal(size=(10, 9))
    x = (middles[random.integers(0, 10, 700)] + 0.4 * random.normal(size=(700, 9))).astype(np.float32)
    x[200:260] = x[50]
    return [(i, v.tolist(), int(random.integers(0, 4))) for i, v in enumerate(x)]


def test_all_negatives_are_found(spark, rows):
    nan = float("nan")
    odd = [(750, None, 1), (800, [nan] * 9, 1), (850, [None] * 9, 1), (900, [1.0] * 9, None), (950, [1.0], 1), (None, [1.0] * 9, 1), (1000, [3e38] * 9, 2), (1050, [], 1)]
    table = spark.createDataFrame([(*r, "x", "y", 1) for r in rows + odd], SCHEMA).repartition(3)
    want = expected(rows, set(range(0, 700, 50)))
    for block in (100, 50_000):
        got = hard_negatives(table, F.col("vec_id") % 50 == 0, block=block, centres=6)
        assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 0.9], 1), (3, [0.9, 0.5], 2), (3, [0.9, 0.5], 2), (4, [-1.0, -1.0], 2), (5, [0.0, 0.0], 1)]
    got = hard_negatives(spark.createDataFrame([(*r, "", "", 0) for r in rows], SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, {0})


def test_search_ends_before_the_last_cell():
    random = np.random.default_rng(4)
    x = np.floor(random.normal(size=(8, 6))[random.integers(0, 8, 5000)] * 2000 + random.normal(size=(5000, 6)) * 20)
    at = np.arange(len(x))
    cells = Cells(Rows(at, at, at % 2, x), (fit_centres(x[:, :3], 16), fit_centres(x[:, 3:], 16)))
    seen, visits = [], cells.visits
    cells.visits = lambda anchor: (seen.append(len(v[0])) or v for v in visits(anchor, 100))
    found = list(cells.best(7, 1, x[7], [{"key": 0, "low": -(1 << 50), "high": 1 << 50}], True, 5))
    scores = x @ x[7]
    assert [r[1] for r in found] == [i for i in np.lexsort((at, -scores)) if i % 2 and i != 7][:5]
    assert sum(seen) < len(x) / 2


def test_embeddings_table(spark, rows, tmp_path):
    spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    moved = [(i, v, (y + 1) % 10 if i % 7 == 0 else y) for i, v, y in rows]
    got = mined_negatives(spark, str(tmp_path))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(moved, set(range(0, 700, 50)))
