-- Orders, units and revenue per order day and product category, of lines whose order is live.
SELECT date_trunc('day', f.order_date) AS date, f.category, count(DISTINCT f.order_id) AS order_count,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(CAST(f.subtotal AS DECIMAL(10, 2))) AS DOUBLE) AS revenue
FROM order_line_facts f
WHERE f.order_id IN (SELECT order_id FROM live_orders)
GROUP BY ALL
