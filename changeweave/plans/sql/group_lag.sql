-- Each reader group's latest committed position per partition and its
-- distance from the end of the log partition.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM offset_commits
), ends AS (
    SELECT topic, partition, max("offset") + 1 AS end_offset FROM (
        SELECT topic, partition, "offset" FROM order_log
        UNION ALL SELECT topic, partition, "offset" FROM contact_log
        UNION ALL SELECT topic, partition, "offset" FROM address_log
        UNION ALL SELECT topic, partition, "offset" FROM item_log)
    GROUP BY topic, partition
)
SELECT r.group_id, r.topic, r.partition, r.committed_offset AS position,
       r.commit_time AS last_commit, e.end_offset, e.end_offset - r.committed_offset AS lag
FROM ranked r LEFT JOIN ends e ON r.topic = e.topic AND r.partition = e.partition
WHERE r.rn = 1
