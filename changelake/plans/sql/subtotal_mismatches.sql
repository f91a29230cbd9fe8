-- Distinct order lines whose subtotal is not quantity x unit price.
WITH d AS (SELECT DISTINCT * FROM shop_order_items),
e AS (SELECT *, (quantity::DECIMAL(10, 0) * unit_price)::DECIMAL(21, 2) AS expected FROM d)
SELECT order_item_id, order_id, quantity, unit_price, subtotal, expected,
       (subtotal - expected)::DECIMAL(22, 2) AS difference
FROM e WHERE expected IS NULL OR subtotal IS NULL OR expected <> subtotal
