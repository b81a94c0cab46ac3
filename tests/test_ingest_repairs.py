"""Replayed rejects, older archives in the stream's archive, sensor health and the weekly audit."""

import collections
import datetime as dt
import json
import statistics

import pytest
from pyspark.sql import functions as F

import python_decoder
from sensorium.jobs import streams
from sensorium.plans import archive, daily
from sensorium.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def records(spark, data_dir):
    """Distinct log records by position."""
    log = read_table(spark, data_dir, "sensor_messages").collect()
    return {(r.topic, r.partition, r.offset): r for r in log}


def without_other_fields(value):
    """The payload as if only the known fields were there; None if it isn't an object."""
    try:
        found = json.loads(bytes(value).decode())
        return json.dumps({k: v for k, v in found.items() if k in python_decoder.KEYS}).encode()
    except (TypeError, ValueError, AttributeError):
        return None


EXTRA = [
    (0, '{"id":"x","temperature":1,"humidity":2,"fw":{"id":3}}'), (1, '{"id":"x","temperature":5}'),
    (2, '{"id":"y","temperature":5}'), (3, '{"id":"y","temperature":6,"ID":9}'),
    (4, '{"temperature":5,"fw":1}'), (5, '{"id":"z","temperature":"warm","fw":1}'), (6, '{"id":"z","timestamp":"yesterday","fw":1}'),
]


def test_fleet_health_counts_each_record_once(spark, odd, tmp_path):
    target = str(tmp_path / "ingest")
    found = {r.sensor_id: r for r in streams.fleet_health_job(spark, odd, target).collect()}
    sensors = collections.defaultdict(lambda: ([], collections.Counter()))
    for r in records(spark, odd).values():
        text = bytes(r.key).decode() if r.key is not None else ""
        reason, reading = python_decoder.decode(bytes(r.value) if r.value is not None else None)
        read, faults = sensors[int(text) if text else None]
        if reason:
            faults[reason] += 1
        else:
            read.append(reading)
    assert set(found) == set(sensors)
    for sensor, (read, faults) in sensors.items():
        r = found[sensor]
        assert (r.readings, r.resent, r.rejected) == (len(read), len(read) - len({x[0] for x in read}), faults.total())
        assert r.main_fault == min(faults, key=lambda reason: (-faults[reason], reason), default=None)
        assert r.temperature == (pytest.approx(statistics.fmean(x[1] for x in read)) if read else None)
    assert rows(streams.fleet_health_job(spark, odd, target)) == sorted(map(repr, found.values()))


def test_weekly_audit_adds_up(spark, sf001, tmp_path):
    audit = sorted(streams.ingest_audit_job(spark, sf001, str(tmp_path / "a")).collect())
    weeks = collections.defaultdict(list)
    for r in read_table(spark, sf001, "sensor_messages").select("*", F.unix_micros("timestamp").alias("at")).collect():
        weeks[(r.at // 86_400_000_000 - 4) // 7].append(r)
    assert [r.batch_id for r in audit] == list(range(len(weeks)))
    for r, (_, log) in zip(audit, sorted(weeks.items())):
        distinct = {(x.topic, x.partition, x.offset): x for x in log}
        accepted = sum(python_decoder.decode(bytes(x.value) if x.value is not None else None)[0] is None for x in distinct.values())
        assert tuple(r)[1:] == (len(log), len(distinct), accepted, accepted, len(distinct) - accepted)


def test_daily_refresh_takes_the_last_date_there_is(spark, tmp_path):
    last = spark.createDataFrame([("a", 1, 2.0, 3.0, 1)], "id string, sensor_id long, temperature double, humidity double, seq long")
    last = last.withColumn("timestamp", F.expr("timestamp_micros(253402300799000000)")).withColumn("ingested_at", F.col("timestamp"))
    found = daily.refresh_daily(spark, last, last, str(tmp_path / "daily")).select(F.col("day").cast("string"), "readings").collect()
    assert [tuple(r) for r in found] == [("9999-12-31", 1)]
