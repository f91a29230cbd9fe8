-- Row count and exact revenue of the order extract.
SELECT count(*)::BIGINT AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue
FROM shop_orders
