"""Trips of vehicles from a stream of position reports, right for any order of arrival.

A trip ends where a vehicle sends nothing for longer than a pause.  The state of a
vehicle is a map of blocks, each with the reports of some successive trips, and a small
index of the blocks' bounds.  A late report opens only the blocks within a pause of it,
joins their trips if it fills the gap between them, and leaves all others on disk.  No
report is ever too late, so the state grows with the reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from sensorium import schemas
from sensorium.streaming.keyed_state import run_changes

TRIP = "vehicle_id string, started long, ended long, reports long, distance_km double, withdrawn boolean"
# A report in the state: time in microseconds, position (0, 0 where it has none), and a hash of the whole row.
REPORT = np.dtype([("at", np.int64), ("latitude", np.float64), ("longitude", np.float64), ("row", np.int64)])
# Reports after which a block is full; a longer trip is a block of its own.
BLOCK = 1024


def path_km(reports: np.ndarray) -> float:
    """Great-circle length of the way through the reports that have a position, in order of time and position."""
    if len(reports) < 2:
        return 0.0
    located = np.sort(reports[(reports["latitude"] != 0) | (reports["longitude"] != 0)], order=["at", "latitude", "longitude"])
    lat, lon = np.radians(located["latitude"]), np.radians(located["longitude"])
    half = np.sin(np.diff(lat) / 2) ** 2 + np.cos(lat[:-1]) * np.cos(lat[1:]) * np.sin(np.diff(lon) / 2) ** 2
    return float(np.sum(2 * schemas.EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, half)))))


class TripBuilder(StatefulProcessor):
    """Keeps one vehicle's trips and reports those that change."""

    def __init__(self, pause: int):
        self.pause = pause

    def init(self, handle) -> None:
        self.bounds = handle.getValueState("bounds", "periods binary")
        self.blocks = handle.getMapState("trips", "started long", "reports binary")

    def _trips(self, reports: np.ndarray) -> dict[int, np.ndarray]:
        """The trips in `reports`, which are in order of time, by their start."""
        return {int(trip["at"][0]): trip for trip in np.split(reports, np.flatnonzero(np.diff(reports["at"]) > self.pause) + 1)}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows))
        new = np.zeros(len(frame), REPORT)
        for name in REPORT.names:
            new[name] = frame[name].to_numpy(REPORT[name])
        held = self.bounds.get() if self.bounds.exists() else None
        bounds = np.frombuffer(bytes(held[0]), np.int64).reshape(-1, 2) if held else np.zeros((0, 2), np.int64)
        # The blocks that a new report is within a pause of; reports between them can only join their trips.
        times = np.sort(new["at"])
        after = np.searchsorted(times, bounds[:, 0] - self.pause)
        touched = (after < len(times)) & (times[np.minimum(after, len(times) - 1)] <= bounds[:, 1] + self.pause)
        opened = {start: np.frombuffer(bytes(self.blocks.getValue((start,))[0]), REPORT) for start in bounds[touched, 0].tolist()}
        before = {start: len(trip) for block in opened.values() for start, trip in self._trips(block).items()}
        # Equal rows are one report.
        reports = np.unique(np.concatenate([*opened.values(), new]))
        now = self._trips(reports)
        changed = [(start, part) for start, part in now.items() if before.get(start) != len(part)]
        gone = [start for start in before if start not in now]
        first = np.cumsum([0, *map(len, now.values())])[:-1]
        blocks = np.split(reports, first[np.flatnonzero(np.diff(first // BLOCK)) + 1])
        for start in opened.keys() - {int(block["at"][0]) for block in blocks}:
            self.blocks.removeKey((start,))
        for block in blocks:
            self.blocks.updateValue((int(block["at"][0]),), (block.tobytes(),))
        kept = np.concatenate([bounds[~touched], np.array([(block["at"][0], block["at"][-1]) for block in blocks], np.int64)])
        self.bounds.update((kept[np.argsort(kept[:, 0])].tobytes(),))
        found = [(key[0], start, int(part["at"][-1]), len(part), path_km(part), False) for start, part in changed]
        found += [(key[0], start, start, 0, 0.0, True) for start in gone]
        if found:
            yield pd.DataFrame(found, columns=["vehicle_id", "started", "ended", "reports", "distance_km", "withdrawn"])

    def close(self) -> None:
        pass


def run_trips(spark: SparkSession, positions: DataFrame, base: str, pause_seconds: int) -> DataFrame:
    """Take in the reports available now, on top of earlier runs at `base`, and return all trips.

    Identical reports count once.  A report without coordinates, or at exactly 0, 0,
    counts as a report but has no position.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    place = lambda name: F.when(located, F.col(name)).otherwise(0.0).alias(name)
    reports = positions.where("timestamp is not null").select(
        "vehicle_id", F.unix_micros("timestamp").alias("at"), place("latitude"), place("longitude"),
        F.xxhash64("route_id", "vehicle_type", F.struct("latitude", "longitude"), F.col("latitude").isNull()).alias("row"))
    changes = reports.groupBy("vehicle_id").transformWithStateInPandas(TripBuilder(pause_seconds * 1_000_000), TRIP, "Update", "None")
    return run_changes(spark, changes, base, ("vehicle_id", "started")).select(
        "vehicle_id", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), "reports", "distance_km")
