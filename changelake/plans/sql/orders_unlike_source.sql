-- Orders that only one side has, and columns whose replicated value no latest source row holds.
WITH source AS (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, shipping_address
                FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS r FROM shop_orders) WHERE r = 1),
     pairs AS (SELECT s.order_id, o.customer_id IS NOT DISTINCT FROM s.customer_id AS customer_id, o.order_date IS NOT DISTINCT FROM s.order_date AS order_date,
                      o.status IS NOT DISTINCT FROM s.status AS status, CAST(o.total_amount AS DECIMAL(10, 2)) IS NOT DISTINCT FROM s.total_amount AS total_amount,
                      o.shipping_address IS NOT DISTINCT FROM s.shipping_address AS shipping_address
               FROM live_orders o JOIN source s USING (order_id))
SELECT DISTINCT order_id, 'missing_in_lake' AS issue FROM source WHERE order_id NOT IN (SELECT order_id FROM live_orders)
UNION ALL SELECT order_id, 'missing_in_source' FROM live_orders WHERE order_id NOT IN (SELECT order_id FROM source)
UNION ALL SELECT order_id, 'customer_id' FROM pairs GROUP BY order_id HAVING NOT bool_or(customer_id)
UNION ALL SELECT order_id, 'order_date' FROM pairs GROUP BY order_id HAVING NOT bool_or(order_date)
UNION ALL SELECT order_id, 'status' FROM pairs GROUP BY order_id HAVING NOT bool_or(status)
UNION ALL SELECT order_id, 'total_amount' FROM pairs GROUP BY order_id HAVING NOT bool_or(total_amount)
UNION ALL SELECT order_id, 'shipping_address' FROM pairs GROUP BY order_id HAVING NOT bool_or(shipping_address)
