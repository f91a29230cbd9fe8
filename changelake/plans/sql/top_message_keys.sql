-- Top ten keys by distinct messages per topic, ties kept.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM change_events),
c AS (SELECT topic, key, count(*) AS messages FROM m GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY topic ORDER BY messages DESC) AS rnk,
             messages / sum(messages) OVER (PARTITION BY topic) AS share FROM c)
SELECT topic, key, messages::BIGINT AS messages, rnk::INTEGER AS rank, share::DOUBLE AS share FROM r WHERE rnk <= 10
