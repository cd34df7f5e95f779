-- Distinct records, tombstones and key+value bytes per log and UTC hour.
WITH logs AS (
    SELECT topic, partition, "offset", timestamp, key, value FROM order_log
    UNION ALL SELECT topic, partition, "offset", timestamp, key, value FROM contact_log
    UNION ALL SELECT topic, partition, "offset", timestamp, key, value FROM address_log
    UNION ALL SELECT topic, partition, "offset", timestamp, key, value FROM item_log
), recs AS (SELECT DISTINCT * FROM logs)
SELECT topic, date_trunc('hour', timestamp) AS hour, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL
                        OR trim(value, ' ' || chr(9) || chr(13) || chr(10)) = 'null') AS tombstones,
       sum(coalesce(strlen(key), 0) + coalesce(strlen(value), 0)) AS bytes
FROM recs GROUP BY topic, date_trunc('hour', timestamp)
