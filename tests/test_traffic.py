"""Traffic counts on four hand-made position reports, and the site join against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fixtures import at, positions
from sensorium import schemas
from sensorium.functions.geo import grid_cell
from sensorium.operators import traffic as ops
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module")
def four(spark):
    return positions(spark)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_totals_and_breakdown(four):
    assert _rows(ops.traffic_totals(four)) == [
        ("Route-37", "Bus", 2), ("Route-37", "Taxi", 1), ("Route-82", "Large Truck", 1)
    ]
    assert _rows(ops.route_breakdown(four)) == [("Bus", 2), ("Taxi", 1)]


def test_pivot_has_every_known_route(four):
    got = {r.route_id: tuple(r)[1:] for r in ops.traffic_pivot(four).collect()}
    assert got == {"Route-37": (2, 0, 0, 0, 1), "Route-82": (0, 1, 0, 0, 0), "Route-43": (0, 0, 0, 0, 0)}


def test_pivot_ignores_other_spellings(spark):
    rows = [("v", "route-37", "Bus", 1.0, 1.0, at(12, 0, 0)), ("w", "Route-37", "Bus ", 1.0, 1.0, at(12, 0, 0))]
    got = ops.traffic_pivot(positions(spark, rows)).collect()
    assert all(sum(tuple(r)[1:]) == 0 for r in got)


def test_window_counts_each_report_three_times(four):
    rows = ops.traffic_window(four).collect()
    assert sum(r.total_count for r in rows) == 12
    last = sorted(tuple(r)[2:] for r in rows if r.window_start == at(12, 0, 30))
    assert last == [("Route-37", "Bus", 1), ("Route-37", "Taxi", 1), ("Route-82", "Large Truck", 1)]


def test_grid_heatmap(four):
    cells = _rows(ops.grid_heatmap(four, at(12, 1, 0), 120).select("lat_cell", "lon_cell", "total_count"))
    assert cells == [(106720, -12526, 2), (106722, -12526, 1), (106920, -12526, 1)]


def test_grid_snap_rounds_halves_up(spark):
    df = spark.createDataFrame([(-5.2036514,), (53.315853,), (-0.00125,), (None,)], "x double")
    assert [r.c for r in df.select(grid_cell("x").alias("c")).collect()] == [-10407, 106632, -2, None]


def test_poi_proximity(spark, four):
    pois = spark.createDataFrame([("p", "Centre", 53.36, -6.263, 1.0), ("q", "Nowhere", 0.0, 0.0, None)], schemas.POI_SITES)
    got = ops.poi_proximity(four, pois, at(12, 1, 0), 120).collect()
    assert sorted(r.vehicle_id for r in got) == ["v1", "v2", "v3"]
    far = ops.reports_at_sites(four, pois.withColumn("radius_km", F.lit(20.0))).where("vehicle_id = 'v4'").first()
    assert round(far.distance_km, 3) == 11.119


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def test_site_join_equals_brute_force(spark):
    rng = random.Random(7)
    # Made-up sites and reports, including ones near the poles and across the antimeridian.
    sites = [("s%d" % i, "x", rng.uniform(-89.9, 89.9), rng.uniform(-180, 180), rng.choice([0.5, 5.0, 80.0, 400.0]))
             for i in range(30)]
    sites += [("pole", "x", 89.95, 10.0, 50.0), ("date", "x", 10.0, 179.99, 30.0), ("none", "x", 1.0, 1.0, None)]
    reports = []
    for i in range(3000):
        s = rng.choice(sites)
        lat = max(-90.0, min(90.0, s[2] + rng.uniform(-3, 3)))
        lon = (s[3] + rng.uniform(-3, 3) + 180) % 360 - 180
        reports.append((f"v{i}", "R", "T", lat, lon, at(12, 0, 0)))
    reports.append(("nolat", "R", "T", None, 1.0, at(12, 0, 0)))
    pois = spark.createDataFrame(sites, schemas.POI_SITES)
    expected = sorted(
        (s[0], r[0])
        for s in sites if s[4] is not None
        for r in reports if r[3] is not None and _haversine(s[2], s[3], r[3], r[4]) <= s[4]
    )
    for cell in (0.05, 1.0):
        got = ops.reports_at_sites(positions(spark, reports), pois, cell_degrees=cell).select("poi_id", "vehicle_id")
        assert sorted(map(tuple, got.collect())) == expected


def test_site_join_without_broadcast_gives_same_rows(spark, four):
    pois = spark.createDataFrame([("p", "Centre", 53.36, -6.263, 1.0)], schemas.POI_SITES)
    a = ops.reports_at_sites(four, pois, max_broadcast_rows=0).select("poi_id", "vehicle_id", "distance_km")
    b = ops.reports_at_sites(four, pois).select("poi_id", "vehicle_id", "distance_km")
    assert _rows(a) == _rows(b)


def test_vehicle_latest_breaks_ties(spark):
    rows = [("v", "R1", "Bus", 1.0, 2.0, at(12, 0, 0)), ("v", "R2", "Bus", 1.5, 2.0, at(12, 0, 0)),
            ("v", "R3", "Bus", 9.0, 9.0, at(11, 0, 0)), ("v", "R4", "Bus", None, 9.0, at(13, 0, 0))]
    got = ops.vehicle_latest(positions(spark, rows)).collect()
    assert [(r.route_id, r.latitude) for r in got] == [("R2", 1.5)]


def test_approx_route_vehicles_within_five_percent(spark, sf01):
    df = read_table(spark, sf01, "vehicle_positions")
    approx = ops.approx_route_vehicles(df)
    exact = df.where("timestamp is not null").groupBy("route_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.countDistinct("vehicle_id").alias("exact")
    )
    joined = approx.join(exact, ["route_id", "hour"], "full").collect()
    assert joined and all(abs(r.vehicles - r.exact) <= 0.05 * r.exact for r in joined)


def test_traffic_feed_items_are_json_documents_of_their_kind(spark, four):
    import json

    pois = spark.createDataFrame([("p", "Centre", 53.36, -6.263, 1.0)], schemas.POI_SITES)
    rows = ops.traffic_feed(four, pois, at(12, 1, 0), 120).collect()
    fields = {
        "heatmap": {"lat_cell", "lon_cell", "latitude", "longitude", "total_count"},
        "total": {"route_id", "vehicle_type", "total_count"},
        "window": {"window_start", "window_end", "route_id", "vehicle_type", "total_count"},
        "poi": {"poi_id", "vehicle_id", "route_id", "vehicle_type", "timestamp", "distance_km"},
    }
    kinds = {}
    for r in rows:
        doc = json.loads(r.payload)
        assert set(doc) == fields[r.kind]
        kinds[r.kind] = kinds.get(r.kind, 0) + 1
    assert kinds == {"heatmap": 3, "total": 3, "window": 3, "poi": 3}
