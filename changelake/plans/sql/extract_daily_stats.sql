-- Per UTC day and status over the order extract, repeats included.
SELECT date_trunc('day', order_date AT TIME ZONE 'UTC') AS date,
       status,
       count(*)::BIGINT AS order_count,
       sum(total_amount)::DOUBLE AS total_revenue,
       (sum(total_amount)::DOUBLE / nullif(count(total_amount), 0)) AS avg_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM shop_orders
GROUP BY 1, 2
