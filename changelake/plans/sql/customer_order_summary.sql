-- Orders, revenue and last order date per live customer.
SELECT c.customer_id, count(o.order_id) AS live_orders,
       coalesce(sum(CAST(o.total_amount AS DECIMAL(10, 2))), 0)::DOUBLE AS total_revenue, max(o.order_date) AS last_order_date
FROM live_customers c LEFT JOIN live_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
