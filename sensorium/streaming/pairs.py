"""Combined alarms: red temperatures with the red humidities of the same sensor around them.

Both series are read as streams.  Only red values go on, each with its arrival's `seq`, so
a sensor's state holds its alarms and not its readings.  A red temperature is reported
alone until a humidity turns up near it, however late; then the pair takes its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from sensorium.streaming.keyed_state import run_changes

PAIR = ("sensor_id long, temperature_seq long, temperature_at long, temperature double, "
        "humidity_seq long, humidity_at long, humidity double, withdrawn boolean")
ALONE = -1 << 63
ALARM = np.dtype([("at", np.int64), ("seq", np.int64), ("value", np.float64)])


class PairFinder(StatefulProcessor):
    """Keeps one sensor's red values of both metrics, by time, and reports new pairs."""

    def __init__(self, within: int):
        self.within = within

    def init(self, handle) -> None:
        self.red = {name: handle.getValueState(name, "alarms binary") for name in ("temperature", "humidity")}

    def _near(self, at: int, others: np.ndarray) -> np.ndarray:
        return others[np.searchsorted(others["at"], at - self.within) : np.searchsorted(others["at"], at + self.within, "right")]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows))
        old, new, now = {}, {}, {}
        for name, state in self.red.items():
            own = frame[frame["metric"] == name]
            came = np.zeros(len(own), ALARM)
            for field in ALARM.names:
                came[field] = own[field].to_numpy(ALARM[field])
            held = state.get() if state.exists() else None
            old[name] = np.frombuffer(bytes(held[0]), ALARM) if held else np.zeros(0, ALARM)
            came = np.unique(came)
            new[name] = came[~np.isin(came["seq"], old[name]["seq"])]
            if len(new[name]):
                now[name] = np.sort(np.concatenate([old[name], new[name]]))
                state.update((now[name].tobytes(),))
            else:
                now[name] = old[name]
        found = []
        alone = lambda t, withdrawn: (key[0], *t[["seq", "at", "value"]].item(), ALONE, None, None, withdrawn)
        pair = lambda t, h: (key[0], *t[["seq", "at", "value"]].item(), *h[["seq", "at", "value"]].item(), False)
        for t in new["temperature"]:
            near = self._near(t["at"], now["humidity"])
            found += [pair(t, h) for h in near] if len(near) else [alone(t, False)]
        paired = {}
        for h in new["humidity"]:
            for t in self._near(h["at"], old["temperature"]):
                found.append(pair(t, h))
                paired[int(t["seq"])] = t
        found += [alone(t, True) for t in paired.values()]
        if found:
            frame = pd.DataFrame(found, columns=[part.split()[0] for part in PAIR.split(", ")])
            yield frame.astype({"humidity_at": "Int64", "humidity": "Float64"})

    def close(self) -> None:
        pass


def run_pairs(spark: SparkSession, temperatures: DataFrame, humidities: DataFrame, base: str, red: float, within_seconds: int) -> DataFrame:
    """Take in the readings available now, on top of earlier runs at `base`, and return all pairs and unpaired temperatures.

    Each stream has `sensor_id, timestamp, seq` and its metric.  Copies of an arrival count once.
    """
    def alarms(readings: DataFrame, metric: str) -> DataFrame:
        rows = readings.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull() & (F.col(metric) >= red))
        return rows.select("sensor_id", F.lit(metric).alias("metric"), F.unix_micros("timestamp").alias("at"), "seq", F.col(metric).alias("value"))

    both = alarms(temperatures, "temperature").unionByName(alarms(humidities, "humidity"))
    changes = both.groupBy("sensor_id").transformWithStateInPandas(PairFinder(within_seconds * 1_000_000), PAIR, "Update", "None")
    stands = run_changes(spark, changes, base, ("temperature_seq", "humidity_seq"))
    return stands.select(
        "sensor_id", "temperature_seq", F.timestamp_micros("temperature_at").alias("temperature_at"), "temperature",
        F.when(F.col("humidity_seq") != ALONE, F.col("humidity_seq")).alias("humidity_seq"),
        F.timestamp_micros("humidity_at").alias("humidity_at"), "humidity")
