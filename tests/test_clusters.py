"""Place clusters equal a brute-force pairwise check with union-find."""

from __future__ import annotations

import math

import pytest

from meteoflow.operators.clusters import place_clusters
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def brute_force(points):
    names = sorted({n for n, _, _ in points}, key=lambda s: s.encode())
    parent = {n: n for n in names}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, (a, la, oa) in enumerate(points):
        for b, lb, ob in points[i + 1:]:
            if a != b and _km((la, oa), (lb, ob)) <= 2.0:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_place_clusters_match_brute_force(spark, roots, scale):
    root = roots[scale]
    points = [(r["name"], r["lat"], r["lon"]) for r in Warehouse(spark, root).places().collect()
              if r["lat"] is not None and r["lon"] is not None]
    want = brute_force(points)
    got = {r["name"]: (r["cluster"], r["size"]) for r in jobs.place_clusters(spark, root).collect()}
    assert got == want


def test_dense_and_chained_places(spark):
    """400 places within a few hundred metres, and a chain of 150 with steps just under the distance."""
    dense = [(f"dense {n:03}", 10.0 + n % 20 * 1e-4, 106.0 + n // 20 * 1e-4) for n in range(400)]
    chain = [(f"chain {n:03}", 12.0 + n * 0.0179, 107.0) for n in range(150)]
    alone = [("alone", 15.0, 100.0), ("alone too", 15.0, 100.02)]
    points = dense + chain + alone
    places = spark.createDataFrame(points + [("nowhere", None, 1.0), (None, 1.0, 1.0)], "name string, lat double, lon double")
    got = {r["name"]: (r["cluster"], r["size"]) for r in place_clusters(places).collect()}
    assert got == brute_force(points)
    assert got["chain 149"] == ("chain 000", 150)
