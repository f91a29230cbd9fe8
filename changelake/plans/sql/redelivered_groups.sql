-- Message contents delivered under two or more offsets.
SELECT topic, "partition", key, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset")::BIGINT AS copies
FROM change_events WHERE value IS NOT NULL
GROUP BY topic, "partition", key, value HAVING count(DISTINCT "offset") >= 2
