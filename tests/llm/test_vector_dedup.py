"""The metric join against all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from keelhouse.llm import vector_dedup


def brute_force(rows, threshold):
    near = {n: set() for n in range(len(rows))}
    fit = lambda v: v and all(c is not None and math.isfinite(c) for c in v) and any(v)
    for a, (_, label, v) in enumerate(rows):
        for b, (_, other, w) in enumerate(rows[:a]):
            if label == other and label is not None and fit(v) and fit(w) and len(v) == len(w):
                if math.fsum(p * q for p, q in zip(v, w)) / (math.hypot(*v) * math.hypot(*w)) >= threshold:
                    near[a].add(b)
                    near[b].add(a)
    out = []
    for n, (vec_id, _, _) in enumerate(rows):
        reach, new = {n}, {n}
        while new:
            new = set().union(*(near[m] for m in new)) - reach
            reach |= new
        least = min((rows[m][0] for m in reach if rows[m][0] is not None), default=None)
        out.append((vec_id, len(near[n]), least, vec_id == least))
    return sorted(out, key=str)


@pytest.mark.parametrize(("cell_rows", "width"), [(4096, 6), (10, 6), (40, 3), (25, 2)])
def test_groups_equal_all_pairs(spark, cell_rows, width):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, width))
    points = [(centres[draw.integers(12)] + draw.normal(size=width) * draw.choice([0.02, 0.3, 2])).tolist() for _ in range(420)]
    rows = [(1000 - n, int(draw.integers(3) // 2), v) for n, v in enumerate(points)]
    rows += [(2000 + n, 1, points[5]) for n in range(30)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * width, [nan] * width, [inf] + [1.0] * (width - 1), [None] * width, points[0][:1], [1e-200] * width, [1e200] * width]
    rows += [(3000 + n, 0, v) for n, v in enumerate(odd)]
    rows += [(4000, None, points[5]), (4001, None, points[5]), (None, 1, points[5]), (None, 0, points[1]), rows[0]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, node int, place string")
    got = vector_dedup.near_duplicate_vectors(table.repartition(6), 0.93, cell_rows)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 0.93)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert vector_dedup.near_duplicate_vectors(nothing).isEmpty()
