-- Last change per order by offset, deleted orders removed.
SELECT order_id, customer_id, order_date, status, total_amount, shipping_address, operation, event_time,
       "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC) AS rn FROM change_rows)
WHERE rn = 1 AND operation IS DISTINCT FROM 'd'
