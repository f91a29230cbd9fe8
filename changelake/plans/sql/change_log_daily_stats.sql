-- Daily statistics per UTC day and status over the change rows.
SELECT date_trunc('day', order_date) AS date, status, count(*)::BIGINT AS order_count,
       sum(total_amount::DECIMAL(10, 2))::DOUBLE AS total_revenue,
       sum(total_amount::DECIMAL(10, 2))::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM change_rows GROUP BY 1, 2
