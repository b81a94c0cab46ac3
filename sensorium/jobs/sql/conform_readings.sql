SELECT id, temperature, humidity, timezone('UTC', epoch_ms("timestamp"."time")) AS "timestamp" FROM legacy_archive
