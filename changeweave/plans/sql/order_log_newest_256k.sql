-- Per order log partition, the newest distinct records whose key+value bytes
-- sum to at most 262144.
WITH recs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM order_log),
s AS (
    SELECT *, sum(coalesce(strlen(key), 0) + coalesce(strlen(value), 0)) OVER (
        PARTITION BY topic, partition ORDER BY "offset" DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM recs
)
SELECT topic, partition, "offset", timestamp, key, value, headers FROM s WHERE total <= 262144
