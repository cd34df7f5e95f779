-- Loader lines with one trailing carriage return removed, split at the first colon.
WITH l AS (
    SELECT file, line_no, topic, regexp_replace(line, '\r$', '') AS line FROM producer_lines
)
SELECT file, line_no, topic, substr(line, 1, instr(line, ':') - 1) AS key,
       substr(line, instr(line, ':') + 1) AS value
FROM l WHERE instr(line, ':') > 0
