-- Lag of each consumer group's last commit behind the latest offset.
WITH latest AS (
  SELECT topic, "partition", max("offset") AS latest_offset
  FROM (SELECT topic, "partition", "offset" FROM change_events
        UNION ALL SELECT topic, "partition", "offset" FROM flat_events)
  GROUP BY 1, 2),
last AS (
  SELECT consumer_group, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM offset_commits GROUP BY 1, 2, 3)
SELECT l.consumer_group, l.topic, l."partition", t.latest_offset, l.committed_offset,
       t.latest_offset + 1 - l.committed_offset AS lag
FROM last l LEFT JOIN latest t ON l.topic = t.topic AND l."partition" = t."partition"
