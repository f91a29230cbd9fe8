-- Daily statistics over current order state.
WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC) AS rn FROM change_rows)
  WHERE rn = 1 AND operation IS DISTINCT FROM 'd')
SELECT date_trunc('day', order_date) AS date, status, count(*)::BIGINT AS order_count,
       sum(total_amount::DECIMAL(10, 2))::DOUBLE AS total_revenue,
       sum(total_amount::DECIMAL(10, 2))::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM live GROUP BY 1, 2
