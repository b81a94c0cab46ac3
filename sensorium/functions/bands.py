"""Gauge zones of the dashboard's dials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorium import schemas


def gauge_band(value, yellow: float = schemas.BAND_YELLOW, red: float = schemas.BAND_RED,
               top: float = schemas.BAND_TOP) -> Column:
    """`normal` below yellow, `yellow` in [yellow, red), `red` in [red, top], `over` above top; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v < yellow, F.lit("normal"))
        .when(v < red, F.lit("yellow"))
        .when(v <= top, F.lit("red"))
        .otherwise(F.lit("over"))
    )
