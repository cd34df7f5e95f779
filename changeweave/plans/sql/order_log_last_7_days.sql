-- Order log rows from 7 days before 2026-05-01 00:00 UTC on, repeats kept.
SELECT topic, partition, "offset", timestamp, key, value, headers FROM order_log
WHERE timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 7 DAY
