-- Child rows whose non-null foreign key has no parent.
SELECT 'orders.customer_id' AS relation, o.order_id AS child_key, o.customer_id AS foreign_key
FROM shop_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items.order_id', i.order_item_id, i.order_id
FROM shop_order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items.product_id', i.order_item_id, i.product_id
FROM shop_order_items i WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
