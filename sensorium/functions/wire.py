"""The JSON wire format of sensor readings, as column expressions.

A payload is a UTF-8 JSON object with the keys `id`, `temperature`, `humidity` and
`timestamp`.  The time is wall-clock text `yyyy-MM-dd HH:mm:ss` at a fixed UTC-7
(never daylight saving), or an integer of epoch milliseconds.  Measurements are
JSON numbers or strings holding a decimal number; an absent or null measurement
is replaced by a configurable value.

Decoding parses each payload once with `try_parse_json` into a VARIANT and casts
it to `MAP<STRING, VARIANT>`, which exposes both the keys and the JSON type of
every member without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import time as tm

# A string measurement must hold a plain decimal number (optional sign, fraction, exponent).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Wire time text: four-digit year (not 0000), two-digit fields.
WIRE_TIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """Binary payload as text: invalid UTF-8 sequences become U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value) -> Column:
    return F.is_valid_utf8(_col(value).cast("string"))


def parse_wire_time_text(text) -> Column:
    """Instant of a `yyyy-MM-dd HH:mm:ss` wall time at fixed UTC-7; null unless a real calendar time."""
    text = _col(text)
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(schemas.WIRE_UTC_OFFSET)), F.lit(schemas.WIRE_TIME_PATTERN + "XXX")
    )
    return F.when(text.rlike(WIRE_TIME_TEXT), parsed)


def epoch_millis_to_instant(millis) -> Column:
    """Epoch milliseconds truncated to whole seconds; null outside years 1 to 9999."""
    ms = _col(millis)
    in_range = ms.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(in_range, F.timestamp_millis(ms - F.pmod(ms, F.lit(1000))))


def format_wire_time(ts) -> Column:
    """Instant as the wire's `yyyy-MM-dd HH:mm:ss` wall time at fixed UTC-7, sub-seconds truncated."""
    return tm.utc_text(ts, schemas.WIRE_UTC_OFFSET_SECONDS)


def _member_type(members: Column, key: str) -> Column:
    return F.schema_of_variant(members.getItem(key))


def _is_json_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def with_members(df: DataFrame, value="value") -> DataFrame:
    """Add `_members`, the payload's members by name; null unless it is one valid UTF-8 JSON object.

    The parser ignores text after a complete value.  So the payload is read as the
    only element of an array, and one that might close the array itself must also be
    valid as the member of an object.
    """
    text = payload_text(value)
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    closes = text.rlike(r"\}\s*\]")
    whole = ~closes | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    staged = df.withColumn("_elements", F.when(is_valid_utf8(value), elements))
    single = (F.size("_elements") == 1) & whole
    return staged.withColumn("_members", F.when(single, F.try_variant_get(F.get("_elements", F.lit(0)), "$", "map<string,variant>")))


def decode_columns(df: DataFrame, value="value", key="key", missing: float | None = 0.0,
                   other_fields: bool = False) -> DataFrame:
    """Add the decoded reading and a rejection reason to every row of `df`.

    Added columns: `payload` (the value as text), `reason` (null when the payload
    is accepted, else one of malformed, unknown_field, missing_id, bad_number,
    bad_timestamp, the first that applies) and `reading`, a struct of `id`,
    `temperature`, `humidity`, `timestamp` (null fields for rejected rows) and
    `sensor_id` (the key read as a decimal integer).  The input columns are kept.
    With `other_fields`, unknown members are passed over instead of rejected.
    """
    parsed = with_members(df, value).withColumn("payload", payload_text(value))
    m = F.col("_members")
    types = parsed.withColumns({f"_t_{k}": _member_type(m, k) for k in schemas.PAYLOAD_KEYS})
    # Member text is needed for the id, and for other members only when they are
    # JSON strings; numbers are read as numbers.
    texts = {
        k: F.variant_get(m.getItem(k), "$", "string") if k == "id"
        else F.when(F.col(f"_t_{k}") == "STRING", F.variant_get(m.getItem(k), "$", "string"))
        for k in schemas.PAYLOAD_KEYS
    }
    typed = types.withColumns(
        {f"_s_{k}": texts[k] for k in schemas.PAYLOAD_KEYS}
        | {"_keys_ok": F.lit(other_fields) | (F.size(F.array_except(F.map_keys(m), F.array(*map(F.lit, schemas.PAYLOAD_KEYS)))) == 0)}
    )

    def absent(k: str) -> Column:
        return F.col(f"_t_{k}").isNull() | (F.col(f"_t_{k}") == "VOID")

    def measurement(k: str) -> tuple[Column, Column]:
        t, s = F.col(f"_t_{k}"), F.col(f"_s_{k}")
        from_number = F.variant_get(m.getItem(k), "$", "double")
        from_text = s.cast("double")
        value_col = (
            F.when(absent(k), F.lit(missing).cast("double"))
            .when(_is_json_number(t), from_number)
            .when((t == "STRING") & s.rlike(DECIMAL_TEXT), from_text)
        )
        ok = absent(k) | _is_json_number(t) | ((t == "STRING") & s.rlike(DECIMAL_TEXT))
        return value_col, ok

    temp_value, temp_ok = measurement("temperature")
    hum_value, hum_ok = measurement("humidity")
    t_ts, s_ts = F.col("_t_timestamp"), F.col("_s_timestamp")
    text_time = F.when(t_ts == "STRING", parse_wire_time_text(s_ts))
    millis_time = F.when(t_ts == "BIGINT", epoch_millis_to_instant(F.variant_get(m.getItem("timestamp"), "$", "bigint")))
    ts_value = F.coalesce(text_time, millis_time)
    ts_ok = absent("timestamp") | ts_value.isNotNull()

    staged = typed.withColumns(
        {
            "_temperature": temp_value,
            "_humidity": hum_value,
            "_timestamp": ts_value,
            "_temp_ok": temp_ok,
            "_hum_ok": hum_ok,
            "_ts_ok": ts_ok,
        }
    )
    reason = (
        F.when(m.isNull(), F.lit("malformed"))
        .when(~F.col("_keys_ok"), F.lit("unknown_field"))
        .when(absent("id"), F.lit("missing_id"))
        .when(~(F.col("_temp_ok") & F.col("_hum_ok")), F.lit("bad_number"))
        .when(~F.col("_ts_ok"), F.lit("bad_timestamp"))
    )
    ok = reason.isNull()
    reading = F.struct(
        F.when(ok, F.col("_s_id")).alias("id"),
        F.when(ok, F.col("_temperature")).alias("temperature"),
        F.when(ok, F.col("_humidity")).alias("humidity"),
        F.when(ok, F.col("_timestamp")).alias("timestamp"),
        (_col(key).cast("string").try_cast("bigint") if key else F.lit(None).cast("bigint")).alias("sensor_id"),
    )
    # The decoded columns come out of a one-row generator.  Filters on `reason`
    # then stay above it, and the parsed payload is not inlined into every
    # consumer, so each payload is parsed exactly once.
    out = staged.select(
        "*", F.inline(F.array(F.struct(reason.alias("reason"), reading.alias("reading"))))
    )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def wire_time_member(df: DataFrame, value="value") -> DataFrame:
    """Add `wire` (the payload's timestamp member as text) for payloads that are JSON objects.

    `wire` is a string member's content or a number's literal; it is null when the
    payload is not an object or has no non-null timestamp member.
    """
    staged = with_members(df, value).withColumn("_ts_member", F.col("_members").getItem("timestamp"))
    t = F.schema_of_variant(F.col("_ts_member"))
    text = F.when(t.isNotNull() & (t != "VOID"), F.variant_get(F.col("_ts_member"), "$", "string"))
    # As in `decode_columns`, a one-row generator keeps later filters from repeating the parse.
    return staged.select(*df.columns, F.inline(F.array(F.struct(text.alias("wire"), t.alias("_ts_type")))))


def parse_wire_member(wire: Column, wire_type: Column) -> Column:
    """Instant of a timestamp member given its text and JSON type; null when invalid."""
    return F.coalesce(
        F.when(wire_type == "STRING", parse_wire_time_text(wire)),
        F.when(wire_type == "BIGINT", epoch_millis_to_instant(wire.try_cast("bigint"))),
    )


def encode_payload(id_col="id", temperature="temperature", humidity="humidity", timestamp="timestamp") -> Column:
    """JSON payload text of a reading, keys in wire order, nulls written as JSON null."""
    return F.to_json(
        F.struct(
            _col(id_col).alias("id"),
            _col(temperature).alias("temperature"),
            _col(humidity).alias("humidity"),
            format_wire_time(timestamp).alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )


def response_payload(temperature="temperature", humidity="humidity") -> Column:
    """The dashboard message `{"temperature": t, "humidity": h}`."""
    return F.to_json(
        F.struct(_col(temperature).alias("temperature"), _col(humidity).alias("humidity")),
        {"ignoreNullFields": "false"},
    )
