-- The five order checks over the change rows, clock 2030-01-01 UTC.
WITH k AS (SELECT order_id, count(*) AS n FROM change_rows GROUP BY order_id),
c AS (
  SELECT (SELECT count(*) FROM change_rows) AS total_records,
         (SELECT count(*) FROM change_rows WHERE order_id IS NULL) AS null_order_ids,
         (SELECT count(*) FROM change_rows WHERE total_amount < 0) AS negative_amounts,
         (SELECT count(*) FROM change_rows WHERE order_date > TIMESTAMP '2030-01-01 00:00:00') AS future_dates,
         (SELECT count(*) FROM k WHERE n > 1) AS duplicate_orders)
SELECT check_name, value::BIGINT AS value, (value > 0 AND check_name <> 'total_records') AS warning
FROM (UNPIVOT c ON total_records, null_order_ids, negative_amounts, future_dates, duplicate_orders
      INTO NAME check_name VALUE value)
