"""Error zones equal an exhaustive search over all boxes."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement

from errorlens.operators.geo import strongest_boxes
from errorlens.plans.drivers import error_zones, find_error_zones


def exhaustive(cells, most):
    lats = range(min(c[0] for c in cells), max(c[0] for c in cells) + 1)
    lons = range(min(c[1] for c in cells), max(c[1] for c in cells) + 1)
    boxes = []
    while len(boxes) < most:
        found = []
        for a, b in combinations_with_replacement(lats, 2):
            for c, d in combinations_with_replacement(lons, 2):
                if any(a <= f and e <= b and c <= h and g <= d for e, f, g, h in boxes):
                    continue
                total = sum(w for y, x, w in cells if a <= y <= b and c <= x <= d)
                if total > 0:
                    found.append((-total, (b - a + 1) * (d - c + 1), a, c, b, d))
        if not found:
            break
        _, _, a, c, b, d = min(found)
        boxes.append((a, b, c, d))
    return boxes


def test_boxes_match_an_exhaustive_search():
    rng = random.Random(4)
    for scale in (1, 1, 1, 2 ** 61):  # large weights leave 64-bit integers
        for _ in range(12):
            cells = [(rng.randrange(-4, 5), rng.randrange(-4, 5), scale * rng.randrange(-2, 3)) for _ in range(14)]
            assert strongest_boxes(cells, 5) == exhaustive(cells, 5), cells
    assert strongest_boxes([], 5) == [] and strongest_boxes([(1, 1, -3), (2, 2, 0)], 5) == []


def sales(spark, rows):
    return spark.createDataFrame(
        rows, "latitude long, longitude long, prediction_error double, split string")


def test_zones_of_a_small_map(spark):
    here, there = (34_010_000, -118_010_000), (34_260_000, -118_260_000)
    rows = [(*here, 0.5, "train")] * 3 + [(*here, 0.1, "train"), (*here, 0.2, "validate"), (*here, 9.0, "test")]
    rows += [(*there, 0.4, "train"), (*there, -0.4, "train"), (*there, 0.3, "train"), (*there, 5.0, "validate")]
    found = [tuple(r) for r in error_zones(sales(spark, rows)).collect()]
    assert found == [(1, 34_000_000, 34_050_000, -118_050_000, -118_000_000, 3, 0, 0.75, 0.4, 0.2)]
    assert error_zones(sales(spark, rows[:0])).count() == 0


def test_zones_of_the_sample(spark, sf_medium):
    rows = find_error_zones(spark, sf_medium).collect()
    assert 1 <= len(rows) <= 5 and [r["zone"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["score"] > 0 for r in rows)
    assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
