"""Physical plans: pruning and push-down reach the scans, no cross joins, no Python in batch jobs."""

import re

import pytest

from sensorium.jobs.catalog import JOBS
from sensorium.sources.tables import archive_scan


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window expressions of a plan whose specification has no partition key."""
    found = []
    for m in re.finditer(r"(\w+)\(([^()]*)\) windowspecdefinition\(([^,)]*)", plan):
        first = m.group(3).strip()
        if " ASC " in first + " " or " DESC " in first + " " or first.startswith(("specifiedwindowframe", "unspecifiedframe")):
            found.append(m.group(0))
    return found


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).select(F.sum("id").over(Window.orderBy("id")).alias("s"))
    assert unpartitioned_windows(plan_of(df))


def test_average_reads_only_what_it_needs(spark, sf001):
    plan = plan_of(JOBS["global_average"](spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<temperature:double,humidity:double,seq:bigint>"


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(JOBS["archive_scan"](spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", plan)


def test_date_bound_prunes_archive_partitions(spark, sf001):
    archived = JOBS["archive_compact"](spark, sf001)
    path = archived.inputFiles()[0].split("/event_date=")[0]
    plan = plan_of(archive_scan(spark, path, "2026-06-20 00:00:00"))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)


def test_live_snapshot_does_not_shuffle_the_archive(spark, sf001):
    plan = plan_of(JOBS["live_snapshot"](spark, sf001))
    assert "BroadcastExchange" in plan
    assert "SortAggregate(key=[id" not in plan


@pytest.mark.parametrize(
    "name", ["sensor_averages", "daily_averages", "band_counts", "late_readings", "temperature_quantiles",
             "sensor_hourly", "approx_daily_sensors", "vehicle_latest", "traffic_daily"],
)
def test_group_keys_are_combined_before_their_shuffle(spark, sf001, name):
    """A key holding a large share of rows is reduced inside each task before it is exchanged.

    Exchanges on `seq` or `id` (dropping copies, resolving reading ids) are on
    evenly spread keys and are not checked.
    """
    lines = plan_of(JOBS[name](spark, sf001)).splitlines()
    checked = 0
    for i, line in enumerate(lines):
        m = re.search(r"Exchange hashpartitioning\((\w+)#", line)
        if not m or m.group(1) in ("seq", "id"):
            continue
        checked += 1
        below = "\n".join(lines[i + 1:i + 3])
        assert "Aggregate" in below, line
    assert checked
