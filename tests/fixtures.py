"""Small hand-made tables with the edge cases of the live views and traffic counts.

All rows are made up for the tests.
"""

import datetime as dt

from sensorium import schemas

DAY = dt.date(2024, 7, 1)


def at(h, m, s):
    return dt.datetime(2024, 7, 1, h, m, s)


# seq, id, temperature, humidity, time: previous minute; exactly on the cut-off; ordinary;
# loses the tie; wins the tie; arrives late; after the minute's last tick.
SEVEN = [
    (1, "a", 23.0, 83.0, at(11, 59, 58)),
    (2, "b", 22.0, 82.0, at(12, 0, 0)),
    (3, "c", 24.0, 84.0, at(12, 0, 14)),
    (4, "d", 26.0, 86.0, at(12, 0, 27)),
    (5, "e", 28.0, 88.0, at(12, 0, 27)),
    (6, "f", 25.0, 85.0, at(12, 0, 12)),
    (7, "g", 27.0, 87.0, at(12, 0, 55)),
]

# A later write of id c with an older time.
REWRITE = [(8, "c", 29.0, 89.0, at(11, 0, 0))]


def readings(spark, rows, sensor_id=7):
    data = [(i, sensor_id, t, h, ts, seq, ts) for seq, i, t, h, ts in rows]
    return spark.createDataFrame(data, schemas.ARCHIVE)


FOUR_POSITIONS = [
    ("v1", "Route-37", "Bus", 53.3601, -6.2631, at(12, 0, 5)),
    ("v2", "Route-37", "Bus", 53.3602, -6.2629, at(12, 0, 40)),
    ("v3", "Route-37", "Taxi", 53.3611, -6.2630, at(12, 0, 50)),
    ("v4", "Route-82", "Large Truck", 53.4600, -6.2630, at(12, 0, 55)),
]


def positions(spark, rows=FOUR_POSITIONS):
    return spark.createDataFrame(rows, schemas.POSITIONS)
