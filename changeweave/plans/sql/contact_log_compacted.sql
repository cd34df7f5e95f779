-- The contact log compacted: the newest record per (partition, key), plus
-- every record with a null key.
WITH recs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM contact_log),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
    FROM recs WHERE key IS NOT NULL
)
SELECT topic, partition, "offset", timestamp, key, value, headers FROM ranked WHERE rn = 1
UNION ALL
SELECT topic, partition, "offset", timestamp, key, value, headers FROM recs WHERE key IS NULL
