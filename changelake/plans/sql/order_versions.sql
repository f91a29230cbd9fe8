-- Type-2 history: versions per order with their validity interval.
WITH r AS (
  SELECT *, lag("offset") OVER w IS NOT NULL
              AND customer_id IS NOT DISTINCT FROM lag(customer_id) OVER w
              AND order_date IS NOT DISTINCT FROM lag(order_date) OVER w
              AND status IS NOT DISTINCT FROM lag(status) OVER w
              AND total_amount IS NOT DISTINCT FROM lag(total_amount) OVER w
              AND shipping_address IS NOT DISTINCT FROM lag(shipping_address) OVER w
              AND operation IS NOT DISTINCT FROM lag(operation) OVER w
              AND event_time IS NOT DISTINCT FROM lag(event_time) OVER w AS dup
  FROM change_rows WINDOW w AS (PARTITION BY order_id ORDER BY "offset")),
k AS (SELECT *, lead(event_time) OVER (PARTITION BY order_id ORDER BY "offset") AS valid_to FROM r WHERE NOT dup)
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY "offset"))::INTEGER AS version,
       customer_id, order_date, status, total_amount, shipping_address, operation,
       event_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM k WHERE operation IS DISTINCT FROM 'd'
