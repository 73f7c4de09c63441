import math
import random

import numpy as np
import pytest

from lotprice.operators.models import kmeans, least_squares
from lotprice.operators.spatial import nearest_neighbours, pairs_within


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def points(n, seed):
    rng = random.Random(seed)
    # Made-up positions: a dense centre plus a few far-away outliers.
    pts = [(f"L{i:03d}", 51.5 + rng.gauss(0, 0.02), -0.1 + rng.gauss(0, 0.03)) for i in range(n)]
    pts += [("FAR1", 10.0, 10.0), ("FAR2", -33.9, 151.2)]
    return pts


def test_nearest_neighbours_exact(spark):
    pts = points(60, 3)
    df = spark.createDataFrame(pts, "lot_id string, lat double, lon double")
    got = {(r.lot_id, r.rank): (r.neighbour, r.distance_km)
           for r in nearest_neighbours(df, 3, start_km=0.2).collect()}
    for key, la, lo in pts:
        d = sorted((haversine((la, lo), (b, c)), k) for k, b, c in pts if k != key)[:3]
        for rank, (dist, other) in enumerate(d, start=1):
            assert got[(key, rank)][0] == other
            assert got[(key, rank)][1] == pytest.approx(dist, rel=1e-9)


def test_pairs_within_radius(spark):
    pts = points(80, 4)
    df = spark.createDataFrame(pts, "lot_id string, lat double, lon double")
    got = {(r.lot_id, r.neighbour) for r in pairs_within(df, df, 1.0).collect()}
    exp = {(a[0], b[0]) for a in pts for b in pts
           if a[0] != b[0] and haversine(a[1:], b[1:]) <= 1.0}
    assert got == exp


def test_neighbours_across_the_date_line_and_at_the_poles(spark):
    pts = [("W", 0.0, 179.999), ("E", 0.0, -179.999), ("FAR", 0.0, 179.98),
           ("P1", 89.999, 0.0), ("P2", 89.999, 180.0), ("P3", 89.99, 90.0), ("S", -89.9999, 12.0)]
    df = spark.createDataFrame(pts, "lot_id string, lat double, lon double")
    for radius in (0.25, 3.0):
        got = {(r.lot_id, r.neighbour) for r in pairs_within(df, df, radius).collect()}
        assert got == {(a[0], b[0]) for a in pts for b in pts
                       if a[0] != b[0] and haversine(a[1:], b[1:]) <= radius}
    nearest = {r.lot_id: r.neighbour for r in nearest_neighbours(df, 1).collect()}
    assert (nearest["W"], nearest["E"], nearest["P1"]) == ("E", "W", "P2")


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    y = 1.5 + 2 * x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
                               "a double, b double, y double")
    fit = least_squares(df, ["a", "b"], "y")
    design = np.column_stack([np.ones(200), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert [fit["intercept"], fit["a"], fit["b"]] == pytest.approx(beta.tolist(), abs=1e-8)
    resid = y - design @ beta
    assert fit["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))
    assert fit["rows"] == 200


def test_kmeans_matches_lloyd(spark):
    rng = np.random.default_rng(1)
    data = np.vstack([rng.normal(c, 0.3, size=(30, 3)) for c in (0, 3, 6)])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(data)],
                               "id int, vec array<double>")
    init = data[[0, 1, 2]]
    assigned, centres = kmeans(df, "vec", init)
    c = init.copy()
    while True:
        lab = np.array([int(np.argmin(((c - p) ** 2).sum(axis=1))) for p in data])
        new = np.array([data[lab == k].mean(axis=0) if (lab == k).any() else c[k]
                        for k in range(3)])
        if np.allclose(new, c, atol=0, rtol=0):
            break
        c = new
    got = {r.id: r.cluster for r in assigned.select("id", "cluster").collect()}
    assert [got[i] for i in range(len(data))] == lab.tolist()
    assert centres == pytest.approx(c, abs=1e-9)
