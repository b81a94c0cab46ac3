"""Record schemas, defaults and fixed values of the sensor and traffic data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Message log record, as a stream reader of the log receives it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Decoded reading as stored in the reading archive.
ARCHIVE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The serialized java.util.Date structure of the original single-sensor archive.
LEGACY_DATE = T.StructType(
    [
        T.StructField("date", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("seconds", T.IntegerType()),
        T.StructField("time", T.LongType()),
        T.StructField("timezoneOffset", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

LEGACY_ARCHIVE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("timestamp", LEGACY_DATE),
    ]
)

POSITIONS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

POI_SITES = T.StructType(
    [
        T.StructField("poi_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
    ]
)

# Schemas of the tables this package reads, by table name.
TABLE_SCHEMAS = {
    "sensor_messages": ENVELOPE,
    "reading_archive": ARCHIVE,
    "legacy_archive": LEGACY_ARCHIVE,
    "vehicle_positions": POSITIONS,
    "poi_sites": POI_SITES,
}

# Gauge values shown when there is no reading: temperature 20, humidity 80.
TEMPERATURE_DEFAULT = 20.0
HUMIDITY_DEFAULT = 80.0
METRIC_DEFAULTS = {"temperature": TEMPERATURE_DEFAULT, "humidity": HUMIDITY_DEFAULT}
METRICS = ("temperature", "humidity")

# Wire format of reading payloads: the JSON keys in the order the sender writes them,
# the wall-clock time text and its fixed zone (UTC-7 on every date, no daylight saving).
PAYLOAD_KEYS = ("id", "temperature", "humidity", "timestamp")
WIRE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
WIRE_UTC_OFFSET = "-07:00"
WIRE_UTC_OFFSET_SECONDS = -7 * 3600
TOPIC = "sensor-data"

# Gauge zone thresholds shared by both metrics: yellow from 75, red from 90, top of scale 100.
BAND_YELLOW = 75.0
BAND_RED = 90.0
BAND_TOP = 100.0

# The bar chart's known routes and vehicle types, in display order.
KNOWN_ROUTES = ("Route-37", "Route-82", "Route-43")
KNOWN_VEHICLE_TYPES = ("Bus", "Large Truck", "Private Car", "Small Truck", "Taxi")

# Heat map grid: 2000 cells per degree, i.e. 0.0005 degree cells.
CELLS_PER_DEGREE = 2000

# Mean Earth radius for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0

# Rejection reasons for payloads, in the order they are tested.
REJECT_REASONS = ("malformed", "unknown_field", "missing_id", "bad_number", "bad_timestamp")
