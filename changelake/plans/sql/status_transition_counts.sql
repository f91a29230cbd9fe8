-- Status changes between consecutive versions, per UTC day of the later version.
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
v AS (SELECT * FROM r WHERE NOT dup AND operation IS DISTINCT FROM 'd'),
p AS (SELECT CAST(event_time AS DATE) AS day, lag(status) OVER w AS from_status, status AS to_status,
             lag("offset") OVER w IS NOT NULL AS has_prev
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY "offset"))
SELECT day, from_status, to_status, count(*)::BIGINT AS transitions
FROM p WHERE has_prev AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2, 3
