-- Current stock and price per product with its number of changes.
SELECT product_id, product_name, category, price, stock_quantity, updated_at, event_time, changes
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY "offset" DESC) AS rn,
             count(*) OVER (PARTITION BY product_id) AS changes
      FROM product_change_rows)
WHERE rn = 1 AND operation IS DISTINCT FROM 'd'
