-- Declared constraint breaches of the four extract tables.
SELECT 'shop_customers' AS table_name, 'primary_key' AS constraint_name, 'customer_id' AS column_name,
       (count(*) - count(DISTINCT customer_id))::BIGINT AS violations FROM shop_customers
UNION ALL SELECT 'shop_customers', 'unique', 'email', (count(email) - count(DISTINCT email))::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_customers', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL)::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_customers', 'max_length', 'email', count(*) FILTER (WHERE length(email) > 255)::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_customers', 'max_length', 'first_name', count(*) FILTER (WHERE length(first_name) > 100)::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_customers', 'max_length', 'last_name', count(*) FILTER (WHERE length(last_name) > 100)::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_customers', 'max_length', 'phone', count(*) FILTER (WHERE length(phone) > 20)::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_products', 'primary_key', 'product_id', (count(*) - count(DISTINCT product_id))::BIGINT FROM shop_products
UNION ALL SELECT 'shop_products', 'not_null', 'product_name', count(*) FILTER (WHERE product_name IS NULL)::BIGINT FROM shop_products
UNION ALL SELECT 'shop_products', 'max_length', 'product_name', count(*) FILTER (WHERE length(product_name) > 255)::BIGINT FROM shop_products
UNION ALL SELECT 'shop_products', 'max_length', 'category', count(*) FILTER (WHERE length(category) > 100)::BIGINT FROM shop_products
UNION ALL SELECT 'shop_orders', 'primary_key', 'order_id', (count(*) - count(DISTINCT order_id))::BIGINT FROM shop_orders
UNION ALL SELECT 'shop_orders', 'max_length', 'status', count(*) FILTER (WHERE length(status) > 50)::BIGINT FROM shop_orders
UNION ALL SELECT 'shop_order_items', 'primary_key', 'order_item_id', (count(*) - count(DISTINCT order_item_id))::BIGINT FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL)::BIGINT FROM shop_order_items
