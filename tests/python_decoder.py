"""A plain-Python decoder of reading payloads, written from the wire-format rules.

It is slow and row-at-a-time on purpose: tests compare the Spark decoder with it.
"""

from __future__ import annotations

import datetime as dt
import json
import re

KEYS = {"id", "temperature", "humidity", "timestamp"}
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
WIRE_ZONE = dt.timezone(dt.timedelta(hours=-7))
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


class Rejected(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _measurement(obj, key, missing):
    v = obj.get(key)
    if v is None:
        return missing
    if isinstance(v, bool):
        raise Rejected("bad_number")
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.fullmatch(v):
        return float(v)
    raise Rejected("bad_number")


def parse_time(v):
    """Instant (aware UTC datetime) of a timestamp member, or None if invalid."""
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        if not TIME_TEXT.fullmatch(v):
            return None
        try:
            local = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return local.replace(tzinfo=WIRE_ZONE).astimezone(dt.timezone.utc)
    if isinstance(v, int):
        if not MIN_MS <= v <= MAX_MS:
            return None
        secs = (v - v % 1000) // 1000
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=secs)
    return None


def decode(value: bytes | None, missing=0.0):
    """(reason, (id, temperature, humidity, timestamp)); reason is None when accepted."""
    try:
        if not value:
            raise Rejected("malformed")
        try:
            obj = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
        except (UnicodeDecodeError, ValueError):
            raise Rejected("malformed")
        if not isinstance(obj, dict):
            raise Rejected("malformed")
        if set(obj) - KEYS:
            raise Rejected("unknown_field")
        if obj.get("id") is None:
            raise Rejected("missing_id")
        t = _measurement(obj, "temperature", missing)
        h = _measurement(obj, "humidity", missing)
        ts = obj.get("timestamp")
        when = None
        if ts is not None:
            when = parse_time(ts)
            if when is None:
                raise Rejected("bad_timestamp")
        ident = obj["id"] if isinstance(obj["id"], str) else json.dumps(obj["id"])
        return None, (ident, t, h, when)
    except Rejected as r:
        return str(r), None
