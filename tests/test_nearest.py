"""The nearest-site search against all pairs, with far, tied and crowded sites."""

import numpy as np
import pytest

from dealloom.operators.nearest import nearest_sites


def distances(points, sites):
    (a, b), (c, d) = np.radians(points).T[:, :, None], np.radians(sites).T[:, None, :]
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.minimum(1, np.sqrt(h)))


def city(rng, n, at=(1.3, 103.8), width=0.2):
    return np.round(rng.normal(at, width, (n, 2)), 3)


@pytest.mark.parametrize("kind", ["city", "globe", "far", "grid"])
def test_same_as_all_pairs(spark, kind):
    rng = np.random.default_rng(5)
    globe = np.c_[np.degrees(np.arcsin(rng.uniform(-1, 1, 60))), rng.uniform(-180, 180, 60)]
    edges = np.array([[90.0, 0], [-90, 50], [0, 180], [0, -180], [10, 179.999], [10, -179.999], [0, 0]])
    points, sites = {
        "city": (city(rng, 80), city(rng, 200)),
        "globe": (np.r_[globe, edges], np.r_[globe[::2] + 0.5 * (np.abs(globe[::2]) < 89), edges[::2]]),
        "far": (np.r_[city(rng, 40, (60, -70)), edges], city(rng, 150)),
        # Points in the middle of a square are equally far from its corners.
        "grid": (np.array([[0.5, 0.5], [0.0, 0.5]]), np.array([[i, j] for i in range(-3, 4) for j in range(-3, 4)], float))}[kind]
    sites = np.unique(sites, axis=0)
    groups = np.arange(len(sites)) % 2
    left = spark.createDataFrame([tuple(map(float, p)) for p in [*points, points[0]]] + [(None, 1.0)], "lat double, lng double")
    right = spark.createDataFrame([(int(g), *map(float, s), i) for i, (g, s) in enumerate(zip(groups, sites))] + [(2, None, None, 0)],
                                  "group int, lat double, lng double, site long")
    got = {(r.lat, r.lng, r.group): (r.site, r.distance_m) for r in nearest_sites(left, right).collect()}
    assert len(got) == 2 * len(np.unique(points, axis=0))
    away = distances(points, sites)
    for i, point in enumerate(points):
        for group in (0, 1):
            own = np.flatnonzero(groups == group)
            site, distance = got[(*map(float, point), group)]
            assert distance == pytest.approx(away[i, own].min(), abs=1e-3)
            assert site in own and away[i, site] == pytest.approx(away[i, own].min(), abs=1e-3)


def test_equally_near_sites_and_empty_sides(spark):
    point = spark.createDataFrame([(0.0, 0.0)], "lat double, lng double")
    sites = spark.createDataFrame([(0, 0.0, 1.0, 7), (0, 0.0, -1.0, 3), (0, 0.0, 2.0, 1)], "group int, lat double, lng double, site long")
    assert [r.site for r in nearest_sites(point, sites).collect()] == [3]
    assert nearest_sites(point.limit(0), sites).count() == nearest_sites(point, sites.limit(0)).count() == 0
