-- Stand-in shop orders from the shared orders table, then daily stats.
WITH o AS (
  SELECT o_custkey AS customer_id,
         CASE o_orderstatus WHEN 'O' THEN 'pending' WHEN 'P' THEN 'processing'
                            WHEN 'F' THEN 'shipped' ELSE o_orderstatus END AS status,
         o_totalprice::DECIMAL(10, 2) AS total_amount,
         CAST(CAST(o_orderdate AS DATE) AS TIMESTAMP) AS date
  FROM orders)
SELECT date, status, count(*)::BIGINT AS order_count, sum(total_amount)::DOUBLE AS total_revenue,
       sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM o GROUP BY 1, 2
