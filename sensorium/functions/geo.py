"""Grid cells and great-circle distances for the traffic map."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorium import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_cell(degrees, cells_per_degree: int = schemas.CELLS_PER_DEGREE) -> Column:
    """Cell number `floor(x * cells_per_degree + 0.5)`: halves round up, so -2.5 gives -2."""
    return F.floor(_col(degrees) * float(cells_per_degree) + 0.5).cast("long")


def cell_centre(cell, cells_per_degree: int = schemas.CELLS_PER_DEGREE) -> Column:
    return _col(cell).cast("double") / float(cells_per_degree)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = schemas.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


KM_PER_DEGREE_LAT = math.pi * schemas.EARTH_RADIUS_KM / 180.0
