"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotprice.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchors):
    rows = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, _ in rows
            if i is not None and v and l is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for i, v, l in rows:
        if not anchors(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in rows if j != i and len(w) == len(v))
        for score, j, _ in [s for s in scored if s[2] == l][:5]:
            fits = [s for s in scored if s[2] != l and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            result += [(i, j, rank, n, -score, -other) for rank, (other, n, _) in enumerate(fits, 1)]
    return sorted(result)


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_equals_brute_force(spark, monkeypatch, spread):
    for name, size in (("BLOCK_ROWS", 200), ("ANCHOR_ROWS", 20), ("LEAF_ROWS", 16), ("QUERIES", 7), ("CENTRES", 4)):
        monkeypatch.setattr(mining, name, size)
    choose = np.random.default_rng(3)
    centres = choose.normal(size=(12, 6))
    vectors = np.float32(centres[choose.integers(0, 12, 700)] + spread * choose.normal(size=(700, 6)))
    rows = [(i, v.tolist(), int(l), "x") for i, (v, l) in enumerate(zip(vectors, choose.integers(0, 4, 700)))]
    rows += [(700 + i, rows[i][1], rows[i][2], "copy") for i in range(30)]  # equal vectors under other ids
    rows += [(1000, None, 1, ""), (1010, [1.0, None] * 3, 1, ""), (1020, [float("nan")] * 6, 1, ""), (1030, [1.0] * 6, None, ""),
             (1040, [float("inf")] * 6, 2, ""), (1050, [], 2, ""), (1060, [1.0, 2.0], 1, ""), (1061, [1.0, 2.5], 1, ""),
             (1062, [1.0, 1.0], 3, ""), (1070, [0.0] * 6, 2, ""), (None, [1.0] * 6, 1, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 10 == 0)


def test_tree_covers_its_rows_and_skips_nodes():
    choose = np.random.default_rng(5)
    vectors = np.floor(256 * (np.repeat(choose.normal(size=(8, 5)), 1000, 0) + 0.01 * choose.normal(size=(8000, 5))))
    tree = mining.cover_tree(vectors)
    assert sorted(tree.order) == list(range(8000)) and (tree.last - tree.first)[tree.leaf].sum() == 8000
    squares = (vectors**2).sum(1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    for node in range(len(tree.first)):
        rows = tree.order[tree.first[node]: tree.last[node]]
        assert np.linalg.norm(points[rows] - points[tree.centre[node]], axis=1).max() <= tree.radius[node] + 1e-6


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
