-- Per log partition: distinct records, repeated rows, offset and time range,
-- tombstones, null keys, distinct keys and key+value bytes.
WITH logs AS (
    SELECT topic, partition, "offset", timestamp, key, value FROM order_log
    UNION ALL SELECT topic, partition, "offset", timestamp, key, value FROM contact_log
    UNION ALL SELECT topic, partition, "offset", timestamp, key, value FROM address_log
    UNION ALL SELECT topic, partition, "offset", timestamp, key, value FROM item_log
), recs AS (
    SELECT topic, partition, "offset", count(*) AS copies,
           any_value(timestamp) AS ts, any_value(key) AS key,
           bool_or(value IS NULL
                   OR trim(value, ' ' || chr(9) || chr(13) || chr(10)) = 'null') AS tomb,
           any_value(coalesce(strlen(key), 0) + coalesce(strlen(value), 0)) AS bytes
    FROM logs GROUP BY topic, partition, "offset"
)
SELECT topic, partition, count(*) AS records, sum(copies) - count(*) AS repeat_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE tomb) AS tombstones,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(DISTINCT key) AS distinct_keys, sum(bytes) AS bytes
FROM recs GROUP BY topic, partition
