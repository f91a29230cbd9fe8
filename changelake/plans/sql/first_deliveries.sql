-- First copy of each message content per topic partition.
SELECT key, value, topic, "partition", min("offset") AS "offset", arg_min("timestamp", "offset") AS "timestamp"
FROM change_events GROUP BY key, value, topic, "partition"
