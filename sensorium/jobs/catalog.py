"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from sensorium.jobs import messages, sensor, streams, traffic

JOBS = {
    "archive_scan": sensor.archive_scan_job,
    "archive_compact": sensor.archive_compact_job,
    "conform_readings": sensor.conform_readings_job,
    "project_temperature": sensor.project_temperature_job,
    "project_humidity": sensor.project_humidity_job,
    "metric_upsert": sensor.metric_upsert_job,
    "current_readings": sensor.current_readings_job,
    "filter_since": sensor.filter_since_job,
    "latest_value": sensor.latest_value_job,
    "archive_migrate": sensor.archive_migrate_job,
    "snapshot_series": sensor.snapshot_series_job,
    "hold_last": sensor.hold_last_job,
    "trailing_history": sensor.trailing_history_job,
    "late_readings": sensor.late_readings_job,
    "duplicate_readings": sensor.duplicate_readings_job,
    "sensor_gaps": sensor.sensor_gaps_job,
    "approx_daily_sensors": sensor.approx_daily_sensors_job,
    "temperature_quantiles": sensor.temperature_quantiles_job,
    "sensor_hold_last": sensor.sensor_hold_last_job,
    "encode_readings": sensor.encode_readings_job,
    "format_wire_timestamp": sensor.format_wire_timestamp_job,
    "average_refresh": sensor.average_refresh_job,
    "legacy_average_refresh": sensor.legacy_average_refresh_job,
    "live_feed": sensor.live_feed_job,
    "average_feed": sensor.average_feed_job,
    "reading_publish": sensor.reading_publish_job,
    "stream_preview": sensor.stream_preview_job,
    "sensor_latest": sensor.sensor_latest_job,
    "live_snapshot": sensor.live_snapshot_job,
    "sensor_snapshot": sensor.sensor_snapshot_job,
    "gauge_bands": sensor.gauge_bands_job,
    "band_counts": sensor.band_counts_job,
    "metric_totals": sensor.metric_totals_job,
    "global_average": sensor.global_average_job,
    "sensor_averages": sensor.sensor_averages_job,
    "daily_averages": sensor.daily_averages_job,
    "minute_summary": sensor.minute_summary_job,
    "sensor_hourly": sensor.sensor_hourly_job,
    "stale_sensors": sensor.stale_sensors_job,
    "gauge_alerts": sensor.gauge_alerts_job,
    "sensor_outliers": sensor.sensor_outliers_job,
    "daily_refresh": sensor.daily_refresh_job,
    "replay_dedup": messages.replay_dedup_job,
    "unwrap_value": messages.unwrap_value_job,
    "decode_readings": messages.decode_readings_job,
    "reject_malformed": messages.reject_malformed_job,
    "reject_summary": messages.reject_summary_job,
    "parse_wire_timestamp": messages.parse_wire_timestamp_job,
    "archive_append": messages.archive_append_job,
    "grid_snap": traffic.grid_snap_job,
    "traffic_totals": traffic.traffic_totals_job,
    "route_breakdown": traffic.route_breakdown_job,
    "traffic_pivot": traffic.traffic_pivot_job,
    "traffic_window": traffic.traffic_window_job,
    "grid_heatmap": traffic.grid_heatmap_job,
    "poi_proximity": traffic.poi_proximity_job,
    "poi_type_counts": traffic.poi_type_counts_job,
    "vehicle_latest": traffic.vehicle_latest_job,
    "traffic_daily": traffic.traffic_daily_job,
    "approx_route_vehicles": traffic.approx_route_vehicles_job,
    "traffic_feed": traffic.traffic_feed_job,
    "message_scan": streams.message_scan_job,
    "ingest_fanout": streams.ingest_fanout_job,
    "log_to_dashboard": streams.log_to_dashboard_job,
    "reject_replay": streams.reject_replay_job,
    "archive_cutover": streams.archive_cutover_job,
    "fleet_health": streams.fleet_health_job,
    "checkpoint_resume": streams.checkpoint_resume_job,
    "ingest_compact": streams.ingest_compact_job,
    "ingest_audit": streams.ingest_audit_job,
    "live_snapshot_stream": streams.live_snapshot_stream_job,
    "average_stream": streams.average_stream_job,
    "traffic_window_stream": streams.traffic_window_stream_job,
    "silence_alert_stream": streams.silence_alert_stream_job,
    "nearest_sites": traffic.nearest_sites_job,
    "traffic_levels": traffic.traffic_levels_job,
    "reading_lookup": sensor.reading_lookup_job,
    "period_sketches": sensor.period_sketches_job,
    "vehicle_trips": streams.vehicle_trips_job,
    "log_relay": streams.log_relay_job,
    "metric_pairs_stream": streams.metric_pairs_stream_job,
    "sensor_recall": sensor.sensor_recall_job,
}
