"""Coastlines, hot spots and nearest sales against plain single-machine versions."""

import math
from collections import Counter

import numpy as np
import pytest

from errorlens.operators.coast import sea_cells, westmost_members
from errorlens.operators.neighbours import first_level, hot_spots, nearest_mean
from errorlens.plans import exploration, locations
from errorlens.plans import preparation as prep
from errorlens.presets import Grid
from oracle import assert_same_rows


@pytest.mark.parametrize("name", ["sf_small", "odd_dir"])
def test_coastlines_match_sql(spark, request, name):
    base = request.getfixturevalue(name)
    assert assert_same_rows(locations.five_westmost_coast(spark, base), base, locations.FIVE_WESTMOST_COAST_SQL)
    assert assert_same_rows(locations.coast_on_every_side(spark, base), base, locations.COAST_ON_EVERY_SIDE_SQL)


def test_westmost_members_with_ties_and_repeats(spark):
    rows = [("a", 1), ("a", 1), ("b", 2), ("c", 2), ("d", 3), ("a", 9)]
    df = spark.createDataFrame([(m, 0, x) for m, x in rows], "home string, latitude long, longitude long")
    got = westmost_members(df, "home", Grid(1.0, 0), 2).select("home", "longitude", "is_coastal").collect()
    # The second place of "a" has three others further west.
    assert Counter(map(tuple, got)) == Counter(
        {("a", 1, True): 2, ("b", 2, True): 1, ("c", 2, True): 1, ("d", 3, False): 1, ("a", 9, False): 1})


@pytest.mark.parametrize("picture", [
    ["####", "..##", ".###"],
    ["#######", "#.....#", "#.###.#", "#.#.#.#", "..#.#.#", ".##...#"],  # a spiral with the corner outside
    ["###", "#.#", "###"],
    ["..#", "...", ".#."],
])
def test_open_water_matches_a_plain_flood(spark, picture):
    cells = {(-y, x): c for y, line in enumerate(picture) for x, c in enumerate(line)}
    land = [k for k, c in cells.items() if c == "#"]
    low, left, high, right = (f(k[i] for k in land) for f, i in ((min, 0), (min, 1), (max, 0), (max, 1)))
    free = lambda k: low <= k[0] <= high and left <= k[1] <= right and cells[k] != "#"
    want, todo = set(), [(low, left)] if free((low, left)) else []
    while todo:
        k = todo.pop()
        if k not in want:
            want.add(k)
            todo += [n for n in ((k[0] + 1, k[1]), (k[0] - 1, k[1]), (k[0], k[1] + 1), (k[0], k[1] - 1)) if free(n)]
    got = sea_cells(spark.createDataFrame(land, "lat_cell long, lon_cell long"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def plain_spots(rows, width, rate=0.05):
    y = np.array([r[2] for r in rows])
    cells = np.array([[r[0] // width, r[1] // width] for r in rows])
    n, out = len(y), {}
    for a, b in set(map(tuple, cells.tolist())):
        block = y[(np.abs(cells - [a, b]) <= 1).all(1)]
        k = len(block)
        z = None if k == n or y.std() == 0 else (block.mean() - y.mean()) / (y.std() * math.sqrt((n - k) / (k * (n - 1))))
        out[a, b] = k, block.mean(), z
    p = {c: math.erfc(abs(z) / math.sqrt(2)) for c, (_, _, z) in out.items() if z is not None}
    order = sorted(p.values())
    limit = max((v for i, v in enumerate(order, 1) if v <= rate * i / len(order)), default=-1)
    return {c: (*v, "none" if c not in p or p[c] > limit else "hot" if v[2] > 0 else "cold") for c, v in out.items()}


def test_hot_spots_match_a_dense_calculation(spark):
    rng = np.random.default_rng(2)
    place = rng.integers(0, 120, (3000, 2))
    error = rng.normal(size=3000) + 2.0 * (place < 25).all(1) - 1.5 * (place > 95).all(1)
    rows = [(int(a), int(b) - 60, float(e)) for (a, b), e in zip(place, error)] * 2
    for some in (rows, rows[:1], [(1, 1, 2.0), (100, 1, 2.0)], []):
        df = spark.createDataFrame(some, "latitude long, longitude long, e double")
        got = {(r.lat_cell, r.lon_cell): tuple(r)[2:] for r in hot_spots(df, 10, "e").collect()}
        want = plain_spots(some, 10) if some else {}
        assert got.keys() == want.keys()
        for cell, (sales, mean, z, spot) in want.items():
            assert (got[cell][0], got[cell][3]) == (sales, spot)
            assert got[cell][1] == pytest.approx(mean) and got[cell][2] == (None if z is None else pytest.approx(z, abs=1e-9))
        if len(some) > 1000:
            assert {"hot", "cold", "none"} == {r[3] for r in got.values()}


def plain_nearest(query, points, k):
    member, lat, lon = query
    away = sorted(((100 * (lat - a)) ** 2 + (83 * (lon - b)) ** 2, v) for m, a, b, v in points if m != member)
    near = [v for d, v in away if d <= away[min(k, len(away)) - 1][0]] if away else []
    return len(near), sum(near) / len(near) if near else None


@pytest.mark.parametrize("spread", [200, 30_000, 3_000_000])
def test_nearest_match_an_exhaustive_search(spark, spread):
    rng = np.random.default_rng(spread)
    draw = lambda n: [(f"m{rng.integers(0, 60)}", int(34_000_000 + rng.normal() * spread), int(-118_000_000 + rng.exponential() * spread))
                      for _ in range(n)]
    points = [(*p, float(rng.normal())) for p in draw(300)]
    points += [("crowd", 34_000_000, -118_000_000, 1.0)] * 40 + [("m1", 34_000_000, -118_000_000, 3.0)] * 3
    queries = draw(80) + [("crowd", 34_000_000, -118_000_000), ("m1", 34_000_000, -118_000_000), ("new", 0, 0)]
    place = "member string, latitude long, longitude long"
    for some in (points, points[:4], []):
        got = nearest_mean(spark.createDataFrame(queries * 2, place), spark.createDataFrame(some, place + ", v double"),
                           "member", "v", 10, 100, 83).collect()
        assert len(got) == len(set(queries))
        for r in got:
            n, mean = plain_nearest(tuple(r)[:3], some, 10)
            assert r.neighbours == n and r.mean_value == (None if mean is None else pytest.approx(mean, abs=1e-9))


def test_location_jobs_on_sales(spark, sf_small):
    points = [tuple(r) for r in prep.prepare_dataset(spark, sf_small).where("split = 'train'").select(
        "parcel_id", "latitude", "longitude", "prediction_error").collect()]
    asked = {r.transaction_id: (r.parcel_id, r.latitude, r.longitude)
             for r in prep.prepare_dataset(spark, sf_small).where("split = 'validate'").collect()}
    rows = locations.predict_from_nearby_sales(spark, sf_small).collect()
    assert len(rows) == prep.prepare_dataset(spark, sf_small).where("split = 'validate'").count()
    for r in rows[:60]:
        n, mean = plain_nearest(asked[r.transaction_id], points, 10)
        assert (r.neighbours, r.predicted_error) == (n, pytest.approx(mean, abs=1e-9))
    score = locations.nearby_sales_score(spark, sf_small).first()
    assert score.rmse == pytest.approx(math.sqrt(np.mean([(r.predicted_error - r.prediction_error) ** 2 for r in rows])))
    spots = locations.error_hot_spots(spark, sf_small)
    assert spots.count() == exploration.point_density(spark, sf_small).count()


def test_crowded_maps_have_finer_levels(spark):
    places = spark.range(4000).selectExpr("double(id % 80) as latitude", "double(id div 80) as longitude")
    assert first_level(places, 10) < 0
    assert first_level(places.limit(30), 10) == first_level(places.limit(0), 10) == 0
