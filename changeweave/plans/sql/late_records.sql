-- Records whose timestamp is behind the greatest timestamp of the earlier
-- records of their log partition.
WITH recs AS (
    SELECT DISTINCT topic, partition, "offset", key, timestamp FROM (
        SELECT topic, partition, "offset", key, timestamp FROM order_log
        UNION ALL SELECT topic, partition, "offset", key, timestamp FROM contact_log
        UNION ALL SELECT topic, partition, "offset", key, timestamp FROM address_log
        UNION ALL SELECT topic, partition, "offset", key, timestamp FROM item_log)
), s AS (
    SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM recs
)
SELECT topic, partition, "offset", key, timestamp, prior_max,
       (epoch_us(prior_max) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM s WHERE timestamp < prior_max
