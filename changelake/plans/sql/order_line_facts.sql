-- One row per live order line, with its order and with the product as it stood when the line was created.
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.subtotal,
       o.customer_id, o.order_date, o.status,
       CASE WHEN p.last.operation IS DISTINCT FROM 'd' THEN p.last.product_name END AS product_name,
       CASE WHEN p.last.operation IS DISTINCT FROM 'd' THEN p.last.category END AS category,
       CASE WHEN p.last.operation IS DISTINCT FROM 'd' THEN p.last.price END AS list_price
FROM live_lines l
LEFT JOIN live_orders o ON o.order_id = l.order_id
LEFT JOIN (SELECT i.order_item_id, arg_max({'operation': c.operation, 'product_name': c.product_name, 'category': c.category, 'price': c.price}, c."offset") AS last
           FROM live_lines i JOIN product_change_rows c ON c.product_id = i.product_id AND c.event_time <= i.created_at
           GROUP BY i.order_item_id) p ON p.order_item_id = l.order_item_id
