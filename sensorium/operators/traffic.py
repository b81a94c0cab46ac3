"""Vehicle traffic operators: counts by route and type, sliding windows, heat-map cells
and points of interest.

Route and type values are compared exactly (case, spaces and empty strings kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import time as tm
from sensorium.functions.geo import KM_PER_DEGREE_LAT, cell_centre, grid_cell, haversine_km
from sensorium.plans.storage import BROADCAST_ROW_LIMIT, bounded_broadcast


def recent(positions: DataFrame, as_of, lookback_seconds: int) -> DataFrame:
    """Reports with a time in (as_of - lookback, as_of]."""
    ts, until = F.col("timestamp"), tm.micros_of(as_of)
    after = F.timestamp_micros(F.lit(until - lookback_seconds * tm.MICROS_PER_SECOND))
    return positions.where((ts > after) & (ts <= tm.instant(as_of)))


def with_coordinates(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def grid_snap(positions: DataFrame, cells_per_degree: int = schemas.CELLS_PER_DEGREE) -> DataFrame:
    """Each report with its heat-map cell, `floor(degrees * cells_per_degree + 0.5)`."""
    return positions.select(
        "vehicle_id",
        "timestamp",
        "latitude",
        "longitude",
        grid_cell("latitude", cells_per_degree).alias("lat_cell"),
        grid_cell("longitude", cells_per_degree).alias("lon_cell"),
    )


def traffic_totals(positions: DataFrame) -> DataFrame:
    """Reports per exact (route_id, vehicle_type), every row counted."""
    return positions.groupBy("route_id", "vehicle_type").agg(F.count(F.lit(1)).alias("total_count"))


def route_breakdown(positions: DataFrame, route: str = "Route-37") -> DataFrame:
    """Reports per vehicle type on one route (the doughnut chart)."""
    return (
        positions.where(F.col("route_id") == route)
        .groupBy("vehicle_type")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def _type_column(vehicle_type: str) -> str:
    return vehicle_type.lower().replace(" ", "_")


def traffic_pivot(positions: DataFrame, routes=schemas.KNOWN_ROUTES, types=schemas.KNOWN_VEHICLE_TYPES) -> DataFrame:
    """Counts of the known routes by the known types, one row per route even without reports."""
    spark = positions.sparkSession
    known = positions.where(F.col("route_id").isin(*routes) & F.col("vehicle_type").isin(*types))
    counts = known.groupBy("route_id").agg(
        *[F.count(F.when(F.col("vehicle_type") == t, 1)).alias(_type_column(t)) for t in types]
    )
    route_list = spark.createDataFrame([(r,) for r in routes], "route_id string")
    # `counts` has at most one row per listed route, so its broadcast is bounded by the list.
    out = route_list.join(F.broadcast(counts), "route_id", "left")
    return out.select("route_id", *[F.coalesce(F.col(_type_column(t)), F.lit(0)).cast("long").alias(_type_column(t)) for t in types])


def traffic_window(positions: DataFrame, length: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Reports per sliding window [w, w + length), w every `slide` since the epoch, route and type."""
    rows = positions.where(F.col("timestamp").isNotNull())
    out = rows.groupBy(F.window("timestamp", length, slide).alias("w"), "route_id", "vehicle_type").agg(
        F.count(F.lit(1)).alias("total_count")
    )
    return out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "route_id", "vehicle_type", "total_count"
    )


def grid_heatmap(positions: DataFrame, as_of, lookback_seconds: int = 120,
                 cells_per_degree: int = schemas.CELLS_PER_DEGREE) -> DataFrame:
    """Reports per grid cell in (as_of - lookback, as_of], with the cell centre."""
    rows = grid_snap(with_coordinates(recent(positions, as_of, lookback_seconds)), cells_per_degree)
    out = rows.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("total_count"))
    return out.select(
        "lat_cell",
        "lon_cell",
        cell_centre("lat_cell", cells_per_degree).alias("latitude"),
        cell_centre("lon_cell", cells_per_degree).alias("longitude"),
        "total_count",
    )


def _lon_columns(cell_degrees: float) -> int:
    return int(round(360.0 / cell_degrees))


def _report_cells(reports: DataFrame, cell_degrees: float) -> DataFrame:
    n = _lon_columns(cell_degrees)
    return reports.withColumns(
        {
            "_lat_cell": F.floor(F.col("latitude") / cell_degrees).cast("long"),
            "_lon_cell": F.pmod(F.floor((F.col("longitude") + 180.0) / cell_degrees).cast("long"), F.lit(n)),
        }
    )


def poi_cells(pois: DataFrame, cell_degrees: float) -> DataFrame:
    """Each site repeated over the coarse grid cells that its radius can reach.

    The latitude span is radius / km-per-degree; the longitude span is the exact
    half-width of a spherical cap, asin(sin(r / R) / cos(latitude)), or the whole
    circle when the cap reaches a pole.  Sites with a null radius reach nothing.
    """
    n = _lon_columns(cell_degrees)
    margin = 1.000001
    r = F.col("radius_km")
    dlat = r / KM_PER_DEGREE_LAT * margin
    lat_lo = F.greatest(F.col("latitude") - dlat, F.lit(-90.0))
    lat_hi = F.least(F.col("latitude") + dlat, F.lit(90.0))
    reaches_pole = (F.abs(F.col("latitude")) + dlat) >= 90.0
    ratio = F.sin(r / schemas.EARTH_RADIUS_KM) / F.cos(F.radians(F.col("latitude")))
    dlon = F.when(reaches_pole | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)) * margin + 1e-9)
    lon_lo = F.floor((F.col("longitude") - dlon + 180.0) / cell_degrees).cast("long")
    lon_hi = F.floor((F.col("longitude") + dlon + 180.0) / cell_degrees).cast("long")
    full_circle = (dlon >= 180.0) | (lon_hi - lon_lo + 1 >= n)
    sites = pois.where(r.isNotNull() & (r >= 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sites = sites.select(
        "poi_id",
        F.col("latitude").alias("_poi_lat"),
        F.col("longitude").alias("_poi_lon"),
        F.col("radius_km").alias("_radius_km"),
        F.explode(
            F.sequence(F.floor(lat_lo / cell_degrees).cast("long"), F.floor(lat_hi / cell_degrees).cast("long"))
        ).alias("_lat_cell"),
        F.when(full_circle, F.lit(0).cast("long")).otherwise(lon_lo).alias("_lo"),
        F.when(full_circle, F.lit(n - 1).cast("long")).otherwise(lon_hi).alias("_hi"),
    )
    return sites.select(
        "poi_id", "_poi_lat", "_poi_lon", "_radius_km", "_lat_cell",
        F.explode(F.array_distinct(F.transform(F.sequence("_lo", "_hi"), lambda c: F.pmod(c, F.lit(n))))).alias("_lon_cell"),
    )


def reports_at_sites(reports: DataFrame, pois: DataFrame, cell_degrees: float = 0.05,
                     max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Pairs of (report, site) with the report within the site's radius, and their distance.

    An equi-join on coarse grid cells finds the candidate sites of each report;
    the exact haversine distance then decides.  The site-cell table is broadcast
    when a count shows it is small; otherwise both sides shuffle on the cell key
    (and adaptive execution splits busy cells).
    """
    cells = bounded_broadcast(poi_cells(pois, cell_degrees), max_broadcast_rows)
    rows = _report_cells(with_coordinates(reports), cell_degrees)
    joined = rows.join(cells, ["_lat_cell", "_lon_cell"])
    joined = joined.withColumn(
        "distance_km", haversine_km(F.col("_poi_lat"), F.col("_poi_lon"), F.col("latitude"), F.col("longitude"))
    )
    return joined.where(F.col("distance_km") <= F.col("_radius_km")).drop(
        "_lat_cell", "_lon_cell", "_poi_lat", "_poi_lon", "_radius_km"
    )


def poi_proximity(positions: DataFrame, pois: DataFrame, as_of, lookback_seconds: int = 120) -> DataFrame:
    """Reports in (as_of - lookback, as_of] within a site's radius, with the distance in km."""
    hits = reports_at_sites(recent(positions, as_of, lookback_seconds), pois)
    return hits.select("poi_id", "vehicle_id", "route_id", "vehicle_type", "timestamp", "distance_km")


def poi_type_counts(positions: DataFrame, pois: DataFrame) -> DataFrame:
    """Over all history: reports and distinct vehicles per site and vehicle type."""
    hits = reports_at_sites(positions, pois)
    return hits.groupBy("poi_id", "vehicle_type").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("vehicle_id").alias("vehicles")
    )


def vehicle_latest(positions: DataFrame) -> DataFrame:
    """Each vehicle's newest report, ties broken by latitude, longitude, route and type."""
    rows = with_coordinates(positions).where(F.col("timestamp").isNotNull())
    best = rows.groupBy("vehicle_id").agg(
        F.max(F.struct("timestamp", "latitude", "longitude", "route_id", "vehicle_type")).alias("_r")
    )
    return best.select(
        "vehicle_id",
        F.col("_r.route_id").alias("route_id"),
        F.col("_r.vehicle_type").alias("vehicle_type"),
        F.col("_r.latitude").alias("latitude"),
        F.col("_r.longitude").alias("longitude"),
        F.col("_r.timestamp").alias("timestamp"),
    )


def traffic_daily(positions: DataFrame) -> DataFrame:
    """Per UTC day of the report and exact (route, type): reports and distinct vehicles."""
    rows = positions.where(F.col("timestamp").isNotNull()).withColumn("day", tm.utc_day("timestamp"))
    return rows.groupBy("day", "route_id", "vehicle_type").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("vehicle_id").alias("vehicles")
    )


def traffic_levels(positions: DataFrame) -> DataFrame:
    """Reports and distinct vehicles by UTC day, route and type, and by every combination of these, in one pass.

    `level` names the columns that a row is grouped by, so an undated report's null day
    differs from a total over days.  Each vehicle's reports are counted first; only
    these counts are repeated for the eight levels.
    """
    by = ["day", "route_id", "vehicle_type"]
    counted = positions.groupBy(tm.utc_day("timestamp").alias("day"), *by[1:], "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    chosen = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    levels = counted.cube(*by).agg(chosen.alias("level"), F.sum("n").alias("reports"), F.countDistinct("vehicle_id").alias("vehicles"))
    # An empty table still has a grand total.
    return levels.where("reports > 0").select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *by, "reports", "vehicles")


def approx_route_vehicles(positions: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct vehicles per route and UTC hour.

    The sketch lists the members of small groups, so those are counted exactly.
    """
    rows = positions.where(F.col("timestamp").isNotNull())
    return rows.groupBy("route_id", tm.utc_hour("timestamp").alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", log2_buckets)).alias("vehicles")
    )


def traffic_feed(positions: DataFrame, pois: DataFrame, as_of, lookback_seconds: int = 120) -> DataFrame:
    """The traffic page's message items, one JSON document per row.

    `kind` is `heatmap` (a cell and its count), `total` (a route and type count
    over all history), `window` (the counts of the last 30-second window ending
    at as_of) or `poi` (a vehicle near a site).  Rows stay distributed; a client
    groups them by kind.
    """
    last_end = tm.micros_of(as_of) // (10 * tm.MICROS_PER_SECOND) * 10
    heat = grid_heatmap(positions, as_of, lookback_seconds)
    totals = traffic_totals(positions)
    last_window = traffic_window(recent(positions, last_end, 30))
    last_window = last_window.where(F.col("window_end") == tm.instant(last_end))
    near = poi_proximity(positions, pois, as_of, lookback_seconds)

    def items(kind: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.to_json(F.struct(*df.columns)).alias("payload"))

    return (
        items("heatmap", heat)
        .unionByName(items("total", totals))
        .unionByName(items("window", last_window))
        .unionByName(items("poi", near))
    )

