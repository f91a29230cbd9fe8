-- Change rows per UTC arrival day, delayed over an hour or back-dated.
SELECT CAST("timestamp" AS DATE) AS arrival_day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE "timestamp" > event_time + INTERVAL 1 HOUR)::BIGINT AS delayed,
       count(*) FILTER (WHERE CAST(order_date AS DATE) < CAST("timestamp" AS DATE))::BIGINT AS backdated
FROM change_rows GROUP BY 1
