-- Distinct messages per topic and those whose value mentions "order_id".
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, value FROM change_events)
SELECT topic, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE value IS NOT NULL AND contains(decode(value), '"order_id"'))::BIGINT AS mentioning
FROM m GROUP BY topic
