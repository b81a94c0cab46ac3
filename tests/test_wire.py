"""Payload decoding, rejection reasons and the wire time format."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import python_decoder as rd
from sensorium import schemas
from sensorium.functions import wire
from sensorium.jobs import sensor as sensor_jobs
from sensorium.operators import messages as ops
from sensorium.sources.tables import read_table

UTC = dt.timezone.utc
# A made-up base payload and variations of it, one per wire-format rule.
BASE = {"id": "a", "temperature": 21.5, "humidity": 81.0, "timestamp": "2024-07-01 05:00:10"}


def _payload(**changes) -> bytes:
    obj = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj).encode()


CASES = [
    (_payload(), None, ("a", 21.5, 81.0, dt.datetime(2024, 7, 1, 12, 0, 10, tzinfo=UTC))),
    (_payload(temperature=...), None, ("a", 0.0, 81.0, dt.datetime(2024, 7, 1, 12, 0, 10, tzinfo=UTC))),
    (_payload(temperature=None), None, ("a", 0.0, 81.0, dt.datetime(2024, 7, 1, 12, 0, 10, tzinfo=UTC))),
    (_payload(temperature="21.5"), None, ("a", 21.5, 81.0, dt.datetime(2024, 7, 1, 12, 0, 10, tzinfo=UTC))),
    (_payload(timestamp=1719835210000), None, ("a", 21.5, 81.0, dt.datetime(2024, 7, 1, 12, 0, 10, tzinfo=UTC))),
    (_payload(timestamp=1719835210999), None, ("a", 21.5, 81.0, dt.datetime(2024, 7, 1, 12, 0, 10, tzinfo=UTC))),
    (_payload(timestamp=...), None, ("a", 21.5, 81.0, None)),
    (_payload(temperature="warm"), "bad_number", None),
    (_payload(temperature=True), "bad_number", None),
    (_payload(timestamp="yesterday"), "bad_timestamp", None),
    (_payload(timestamp="2024-02-30 05:00:10"), "bad_timestamp", None),
    (_payload(timestamp=9000000000000000000), "bad_timestamp", None),
    (_payload(timestamp="1719835210000"), "bad_timestamp", None),
    (_payload(timestamp=1.7e12), "bad_timestamp", None),
    (_payload(x=1), "unknown_field", None),
    (_payload(id=...), "missing_id", None),
    (_payload(id=None), "missing_id", None),
    (b'{"id":"k",', "malformed", None),
    (b"null", "malformed", None),
    (b"[1]", "malformed", None),
    (b"", "malformed", None),
    (None, "malformed", None),
    (b"\xff\xfe{}", "malformed", None),
    (b'{\n  "timestamp": "2024-07-01 05:00:10",\n  "id": "b"\n}', None,
     ("b", 0.0, 0.0, dt.datetime(2024, 7, 1, 12, 0, 10, tzinfo=UTC))),
    (b'{"id":"c","temperature":9.116E+01,"humidity":"1e1"}', None, ("c", 91.16, 10.0, None)),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(bytes(str(i), "ascii"), p, "sensor-data", 0, i, dt.datetime(2024, 7, 1), 0) for i, (p, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, schemas.ENVELOPE)
    return {r.offset: r for r in ops.decode_all(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload_rules(decoded, i):
    payload, reason, values = CASES[i]
    row = decoded[i]
    assert row.reason == reason
    if reason is None:
        r = row.reading
        ts = r.timestamp.replace(tzinfo=UTC) if r.timestamp else None
        assert (r.id, r.temperature, r.humidity, ts) == values
        assert r.sensor_id == i


def test_missing_none_keeps_nulls(spark):
    df = spark.createDataFrame([(b"1", _payload(temperature=None), "t", 0, 0, None, 0)], schemas.ENVELOPE)
    row = ops.decode_readings(df, missing=None).first()
    assert row.temperature is None and row.humidity == 81.0


def _check_against_python_decoder(spark, data_dir):
    log = read_table(spark, data_dir, "sensor_messages")
    bad = []
    for r in ops.decode_all(log).select("value", "reason", "reading").collect():
        reason, values = rd.decode(bytes(r.value) if r.value is not None else None)
        got = None
        if r.reason is None:
            ts = r.reading.timestamp.replace(tzinfo=UTC) if r.reading.timestamp else None
            got = (r.reading.id, r.reading.temperature, r.reading.humidity, ts)
        if (r.reason, got) != (reason, values):
            bad.append((r.value, r.reason, reason))
    assert not bad, bad[:5]


def test_decoder_equals_python_decoder(spark, sf001):
    _check_against_python_decoder(spark, sf001)


def test_decoder_equals_python_decoder_on_odd_rows(spark, odd):
    _check_against_python_decoder(spark, odd)


def test_encode_then_decode_returns_the_row(spark, odd):
    readings = read_table(spark, odd, "reading_archive").dropDuplicates(["seq"])
    messages = sensor_jobs.reading_messages(readings).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = ops.decode_all(messages, missing=None)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    back = decoded.select(F.col("offset").alias("seq"), "reading.*").alias("b")
    src = readings.alias("s")
    joined = back.join(src, F.col("b.seq") == F.col("s.seq"))
    cols = ["id", "temperature", "humidity", "timestamp", "sensor_id"]
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")) for c in cols]
    mismatch = joined.where(~(same[0] & same[1] & same[2] & same[3] & same[4]))
    assert joined.count() == readings.count()
    assert mismatch.count() == 0


def test_format_then_parse_returns_the_instant(spark):
    instants = [dt.datetime(2024, 7, 1, 12, 0, 10), dt.datetime(2024, 1, 1, 3, 4, 5), dt.datetime(1969, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    out = df.select("ts", wire.parse_wire_time_text(wire.format_wire_time("ts")).alias("back"),
                    wire.format_wire_time("ts").alias("text")).collect()
    assert [r.back for r in out] == [r.ts for r in out]
    assert out[0].text == "2024-07-01 05:00:10"


def test_published_messages_are_keyed_by_sensor_digits(spark, odd):
    readings = read_table(spark, odd, "reading_archive")
    rows = sensor_jobs.reading_messages(readings).join(readings.dropDuplicates(["seq"]), "seq").collect()
    assert rows and all(r.topic == "sensor-data" for r in rows)
    for r in rows:
        expected = None if r.sensor_id is None else str(r.sensor_id).encode("ascii")
        assert (None if r.key is None else bytes(r.key)) == expected


def test_only_one_whole_object_is_a_payload(spark):
    # Deliberately broken payloads, made up for the test.
    bad = [b'{"id":"a"} trailing', b'{"id":"a"}{"id":"b"}', b'{"id":"a"},{"id":"b"}', b'{"id":"a"}]', b'{"id":"a"}] x', b'{"id":"\xff"}', b"[1]", b""]
    good = [b' {"id":"a]}"} ', b'{"id":"x}]"}']
    rows = spark.createDataFrame([(bytearray(v), None) for v in bad + good], "value binary, key binary")
    reasons = [r.reason for r in wire.decode_columns(rows).collect()]
    assert reasons == ["malformed"] * len(bad) + [None] * len(good)
    text = spark.createDataFrame([(bytearray(b'{"id":"a","temperature":"21.5\\n"}'), None)], "value binary, key binary")
    assert wire.decode_columns(text).first().reason == "bad_number"
