-- The last change of every order line, unless it is a delete.
SELECT * FROM order_item_change_rows
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY "offset" DESC) = 1 AND operation IS DISTINCT FROM 'd'
