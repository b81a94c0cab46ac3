"""The nearest sites of each position report, at whatever distance.

Rings of grid cells around each position grow until they hold enough sites.  A ring has
a radius, and all sites within it are found by an equi-join on cells; once there are `k`
of them, no site outside can be nearer, so the position is done.  Only the others go on
to the next ring.  A handful of sites is compared with every position right away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.geo import KM_PER_DEGREE_LAT, haversine_km
from sensorium.operators.traffic import reports_at_sites, with_coordinates
from sensorium.plans.storage import checkpointed, has_at_most

# Cell sizes in degrees; a ring's radius is the height of its cells, and the last one spans the globe.
RINGS = (0.05, 0.25, 1.25, 6.0, 30.0, 180.0)
FEW_SITES = 100
SITES = "array<struct<distance_km: double, poi_id: string>>"


def _nearest_of(sites: DataFrame, k: int) -> Column:
    """The nearest of a few sites, which become constants of the plan, as structs `(distance_km, poi_id)`."""
    return F.slice(F.array_sort(F.array(*[
        F.struct(haversine_km(F.lit(lat), F.lit(lon), "latitude", "longitude").alias("distance_km"), F.lit(poi).alias("poi_id"))
        for poi, lat, lon in sites.select("poi_id", "latitude", "longitude").collect()]).cast(SITES)), 1, k)


def _by_rings(positions: DataFrame, sites: DataFrame, k: int, rings: tuple[float, ...]) -> DataFrame:
    """`(latitude, longitude, sites)` of distinct positions."""
    done = None
    for cell in rings:
        last = cell == rings[-1]
        # Rounding must not leave out a site on the far side of the globe.
        radius = cell * KM_PER_DEGREE_LAT * (1.001 if last else 1.0)
        near = reports_at_sites(positions, sites.withColumn("radius_km", F.lit(radius)), cell)
        place = Window.partitionBy("latitude", "longitude").orderBy("distance_km", "poi_id")
        best = near.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k)
        best = checkpointed(best.groupBy("latitude", "longitude").agg(
            F.array_sort(F.collect_list(F.struct("distance_km", "poi_id"))).alias("sites")))
        full = best if last else best.where(F.size("sites") == k)
        done = full if done is None else done.unionByName(full)
        if not last:
            positions = checkpointed(positions.join(full, ["latitude", "longitude"], "left_anti"))
            if positions.isEmpty():
                break
    return done


def nearest_sites(positions: DataFrame, pois: DataFrame, k: int = 3, few_sites: int = FEW_SITES,
                  rings: tuple[float, ...] = RINGS) -> DataFrame:
    """Each report's `k` nearest sites by great-circle distance, ties by poi_id; a site's own radius plays no part.

    Reports without coordinates are left out; repeated ones are repeated.
    """
    reports = with_coordinates(positions).select("vehicle_id", "timestamp", "latitude", "longitude")
    sites = pois.where("latitude is not null and longitude is not null")
    if has_at_most(sites, few_sites):
        found = reports.withColumn("sites", _nearest_of(sites, k))
    else:
        distinct = reports.select("latitude", "longitude").distinct()
        found = reports.join(_by_rings(distinct, sites, k, rings), ["latitude", "longitude"])
    ranked = found.select("vehicle_id", "timestamp", "latitude", "longitude", F.posexplode("sites").alias("place", "site"))
    return ranked.select("vehicle_id", "timestamp", "latitude", "longitude", (F.col("place") + 1).alias("rank"), "site.poi_id", "site.distance_km")
