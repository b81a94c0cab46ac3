"""Nearest sites, indexed look-ups, stored summaries and stateful streams against brute force."""

import bisect
import collections
import datetime as dt
import math
import random
import types

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import compare
from sensorium import schemas
from sensorium.jobs import sensor, sql, streams
from sensorium.operators import messages, nearest
from sensorium.operators import readings as ops
from sensorium.plans import keyed, lookup, recall, summaries
from sensorium.sources import kafka
from sensorium.sources.tables import read_table, stream_folder
from sensorium.streaming import pairs, relay, trips


def haversine(a, b):
    (p1, l1), (p2, l2) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("few_sites", [0, 100])
def test_nearest_sites_at_poles_and_the_antimeridian(spark, few_sites):
    rng = random.Random(3)
    spot = lambda: (round(rng.choice([rng.uniform(-90, 90), rng.uniform(89, 90), rng.gauss(47, 0.02)]), 6), round(rng.choice([rng.uniform(-180, 180), 179.99, -179.99]), 6))
    sites = {f"s{i}": spot() for i in range(40)} | {"twin b": (47.0, 8.0), "twin a": (47.0, 8.0)}
    places = [(90.0, 0.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (47.0, 8.0), (47.0, 8.0), (0.0, 0.0)] + [spot() for _ in range(60)]
    reports = [(f"v{i}", "r", "Bus", *p, None) for i, p in enumerate(places)] + [("v", "r", "Bus", None, 3.0, None)]
    pois = spark.createDataFrame([(i, i, *p, None) for i, p in sites.items()], schemas.POI_SITES)
    found = collections.defaultdict(list)
    for r in nearest.nearest_sites(spark.createDataFrame(reports, schemas.POSITIONS), pois, 4, few_sites).collect():
        found[r.vehicle_id].append((r["rank"], r.poi_id, r.distance_km))
    assert len(found) == len(places)
    for i, place in enumerate(places):
        want = sorted((haversine(p, place), name) for name, p in sites.items())[:4]
        got = sorted(found[f"v{i}"])
        assert [r[0] for r in got] == [1, 2, 3, 4]
        assert [r[2] for r in got] == pytest.approx([d for d, _ in want], abs=1e-6)
        if place == (47.0, 8.0):
            assert [r[1] for r in got[:2]] == ["twin a", "twin b"]
    three = pois.limit(3)
    assert nearest.nearest_sites(spark.createDataFrame(reports, schemas.POSITIONS), three, 4, few_sites).count() == 3 * len(places)


def test_look_ups_skip_row_groups(spark, sf01, tmp_path):
    readings = read_table(spark, sf01, "reading_archive")
    path = str(tmp_path / "indexed")
    lookup.write_indexed(spark, readings.repartition(12, "seq"), path, **{"parquet.block.size": "65536", "parquet.enable.dictionary": "false"})
    ids = [r.id for r in readings.where("seq % 3000 = 7").select("id").distinct().collect()][:2]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lookup.find(spark, path, [*ids, ids[0], "no such id"])
        assert sorted(map(repr, found.collect())) == sorted(map(repr, readings.where(F.col("id").isin(ids)).distinct().collect()))
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < readings.count() / 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert lookup.find(spark, path, []).count() == 0


@pytest.mark.parametrize("days", [1, 7])
def test_period_summaries_keep_their_errors(spark, sf01, tmp_path, days):
    readings = read_table(spark, sf01, "reading_archive")
    path = str(tmp_path / "summaries")
    middle = readings.agg(F.expr("percentile(seq, 0.5)").cast("long")).first()[0]
    for part in (readings.where(F.col("seq") <= middle), readings, readings):
        summaries.add_readings(spark, part, path)
    by_day = collections.defaultdict(list)
    for r in readings.where("timestamp is not null").withColumn("us", F.unix_micros("timestamp")).dropDuplicates(["seq"]).collect():
        by_day[dt.date(1970, 1, 1) + dt.timedelta(r.us // 86_400_000_000)].append(r)
    found = {r.day: r for r in summaries.periods(spark, path, days).collect()}
    assert set(found) == set(by_day)
    for day, r in found.items():
        rows = [x for back in range(days) for x in by_day.get(day - dt.timedelta(back), [])]
        heat = sorted(x.temperature for x in rows if x.temperature is not None)
        sensors = len({x.sensor_id for x in rows} - {None})
        assert (r.readings, r.temperatures) == (len(rows), len(heat)) and abs(r.sensors - sensors) <= 0.05 * sensors
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high, wanted = bisect.bisect_left(heat, value) + 1, bisect.bisect_right(heat, value), math.ceil(q * len(heat))
            assert high >= low and low - max(1, 0.01 * len(heat)) <= wanted <= high + max(1, 0.01 * len(heat))


def test_trips_do_not_depend_on_order_or_stops(spark, odd, tmp_path):
    """Late reports join trips that earlier micro-batches had ended."""
    positions = read_table(spark, odd, "vehicle_positions")
    folder, base = str(tmp_path / "in"), str(tmp_path / "out")
    odd_minute = F.unix_micros("timestamp") % 120_000_000 >= 60_000_000
    for part in (positions.where(odd_minute), positions):
        part.repartition(2, F.xxhash64("timestamp")).write.mode("append").parquet(folder)
        found = trips.run_trips(spark, stream_folder(spark, folder, schemas.POSITIONS, 1), base, 3600)
    _, want = compare.duck_rows(compare.duck(odd), sql.load("vehicle_trips"))
    got = compare.spark_rows(found)
    assert got == want, compare.diff(want, got)


class HeldInMemory:
    """A state handle for one key; it holds a single value and a single map."""

    def __init__(self):
        self.value, self.map = None, {}

    def getValueState(self, name, schema):
        return types.SimpleNamespace(exists=lambda: self.value is not None, get=lambda: self.value, update=lambda row: setattr(self, "value", row))

    def getMapState(self, name, key, schema):
        return types.SimpleNamespace(getValue=self.map.__getitem__, updateValue=self.map.__setitem__, removeKey=self.map.__delitem__)


def test_trips_in_many_blocks(monkeypatch):
    """Reports come in any order, a few at a time, into blocks of 4."""
    monkeypatch.setattr(trips, "BLOCK", 4)
    rng = random.Random(5)
    for _ in range(20):
        times = [rng.randrange(3000) for _ in range(200)]
        held, stands = HeldInMemory(), {}
        builder = trips.TripBuilder(10)
        builder.init(held)
        for k in range(0, 200, 8):
            rows = pd.DataFrame({"at": times[k : k + 8], "latitude": 0.0, "longitude": 0.0, "row": 1})
            for frame in builder.handleInputRows(("v",), iter([rows]), None):
                for _, start, end, reports, _, withdrawn in frame.itertuples(index=False):
                    stands[start] = None if withdrawn else (end, reports)
        want, at = {}, sorted(set(times))
        for before, t in zip([-100, *at], at):
            start = t if t - before > 10 else start
            want[start] = (t, want.get(start, (0, 0))[1] + 1)
        assert {start: trip for start, trip in stands.items() if trip} == want
        assert len(held.map) < len(want)


def test_relayed_messages_decode_to_the_same_readings(spark, odd, tmp_path):
    target = str(tmp_path / "relay")
    log = read_table(spark, odd, "sensor_messages").dropDuplicates(messages.RECORD_KEY)
    for _ in range(2):
        found = streams.log_relay_job(spark, odd, target=target)
        assert found.count() == log.count()
    key = ["source_topic", "source_partition", "source_offset"]
    clean = found.where("topic = 'sensor-readings'").select("key", "value", *[F.col(c).alias(c.removeprefix("source_")) for c in key])
    rows = lambda df: sorted(map(repr, df.select("id", "sensor_id", "temperature", "humidity", "timestamp", *messages.RECORD_KEY).collect()))
    assert rows(messages.accepted_records(clean)) == rows(messages.accepted_records(log))
    rejected = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in log.collect()}
    for r in found.where("topic = 'sensor-rejects'").collect():
        assert rejected[r.source_topic, r.source_partition, r.source_offset] == (r.key, r.value)


def test_kafka_messages_carry_topic_and_headers(spark, odd, monkeypatch):
    """Without the connector, the sink's rows and options are looked at where Spark would take them."""
    from pyspark.sql import DataFrameWriter

    saved = {}
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: saved.update(format=name, rows=self._df) or self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: saved.update(options) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: None)
    kafka.kafka_sink(relay.relayed(read_table(spark, odd, "sensor_messages")), "broker:9092", topic=None)
    assert saved["format"] == "kafka" and saved["kafka.bootstrap.servers"] == "broker:9092" and "topic" not in saved
    assert dict(saved["rows"].dtypes) == {"key": "binary", "value": "binary", "topic": "string", "headers": "array<struct<key:string,value:binary>>"}


def test_pairs_replace_lone_temperatures_however_late(spark, sf01, tmp_path):
    readings = read_table(spark, sf01, "reading_archive")
    folder, base = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (readings.where("seq % 3 = 1"), readings):
        part.repartition(2, F.xxhash64("seq")).write.mode("append").parquet(folder)
        series = [stream_folder(spark, folder, schemas.ARCHIVE, files) for files in (1, 2)]
        found = pairs.run_pairs(spark, *series, base, 90.0, 3600)
    _, want = compare.duck_rows(compare.duck(sf01), sql.load("metric_pairs_stream"))
    got = compare.spark_rows(found)
    assert got == want and any(r[4] is None for r in got) and any(r[4] is not None for r in got), compare.diff(want, got)


def test_recalled_sensor_leaves_every_table(spark, odd, tmp_path):
    """Afterwards the tables equal those of an archive that never had the sensor."""
    target = str(tmp_path / "store")
    days = sensor.sensor_recall_job(spark, odd, target=target)
    assert days.count() > 0
    store = recall.RecallableStore(spark, target)
    gone = store.recalled().first().sensor_id
    readings = read_table(spark, odd, "reading_archive")
    rest = readings.where(~F.col("sensor_id").eqNullSafe(gone))
    same = lambda got, want: compare.spark_rows(got.select(*want.columns)) == compare.spark_rows(want)
    assert same(store.archive(), rest.dropDuplicates(["seq"])) and same(store.average(), ops.global_average(rest))
    metrics = keyed.metric_state(keyed.upsert_metrics(spark, rest, str(tmp_path / "metrics")))
    for name in schemas.METRICS:
        assert same(store.metric(name), metrics.where(F.col("metric") == name).drop("metric"))
    assert store.daily().agg(F.sum("readings")).first()[0] == store.archive().count()
    assert store.recall(gone).isEmpty() and store.recalled().count() == 1
    other = readings.where(~F.col("sensor_id").eqNullSafe(gone) & F.col("sensor_id").isNotNull()).first().sensor_id
    assert not store.recall(other).isEmpty() and store.recalled().count() == 2
