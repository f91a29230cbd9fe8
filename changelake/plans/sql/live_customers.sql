-- Last change per customer by offset, deleted customers removed.
SELECT customer_id, email, first_name, last_name, phone, created_at, updated_at, operation, event_time,
       "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY "offset" DESC) AS rn FROM customer_change_rows)
WHERE rn = 1 AND operation IS DISTINCT FROM 'd'
