-- Change rows of the order items envelope topic.
SELECT * FROM (
  SELECT coalesce(
           CASE WHEN json_type(j, '$.after.order_item_id') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(j, '$.after.order_item_id') AS BIGINT) END,
           CASE WHEN json_type(j, '$.before.order_item_id') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(j, '$.before.order_item_id') AS BIGINT) END) AS order_item_id,
         CASE WHEN json_type(j, '$.after.order_id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, '$.after.order_id') AS BIGINT) END AS order_id,
         CASE WHEN json_type(j, '$.after.product_id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, '$.after.product_id') AS BIGINT) END AS product_id,
         CASE WHEN json_type(j, '$.after.quantity') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, '$.after.quantity') AS INTEGER) END AS quantity,
         CASE WHEN json_type(j, '$.after.unit_price') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.after.unit_price'), '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               AND length(json_extract_string(j, '$.after.unit_price')) BETWEEN 4 AND 12
              THEN (SELECT CASE WHEN abs(v) < 10000000000 THEN (v / 100.0)::DECIMAL(10, 2)::DOUBLE END
                    FROM (SELECT CASE WHEN substr(h, 1, 1) IN ('8', '9', 'A', 'B', 'C', 'D', 'E', 'F')
                                      THEN ('0x' || h)::UBIGINT::HUGEINT - (2::HUGEINT ** (4 * length(h)))::HUGEINT
                                      ELSE ('0x' || h)::UBIGINT::HUGEINT END AS v
                          FROM (SELECT hex(try(from_base64(json_extract_string(j, '$.after.unit_price')))) AS h)))
         END AS unit_price,
         CASE WHEN json_type(j, '$.after.subtotal') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.after.subtotal'), '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               AND length(json_extract_string(j, '$.after.subtotal')) BETWEEN 4 AND 12
              THEN (SELECT CASE WHEN abs(v) < 10000000000 THEN (v / 100.0)::DECIMAL(10, 2)::DOUBLE END
                    FROM (SELECT CASE WHEN substr(h, 1, 1) IN ('8', '9', 'A', 'B', 'C', 'D', 'E', 'F')
                                      THEN ('0x' || h)::UBIGINT::HUGEINT - (2::HUGEINT ** (4 * length(h)))::HUGEINT
                                      ELSE ('0x' || h)::UBIGINT::HUGEINT END AS v
                          FROM (SELECT hex(try(from_base64(json_extract_string(j, '$.after.subtotal')))) AS h)))
         END AS subtotal,
         CASE WHEN json_type(j, '$.after.created_at') IN ('UBIGINT', 'BIGINT') THEN make_timestamp(try_cast(json_extract_string(j, '$.after.created_at') AS BIGINT)) END AS created_at,
         CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS operation,
         CASE WHEN json_type(j, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
              THEN make_timestamp(try_cast(json_extract_string(j, '$.ts_ms') AS BIGINT) * 1000) END AS event_time,
         "partition", "offset"
  FROM (SELECT *, CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
        FROM (SELECT *, decode(value) AS t
              FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_events
                    WHERE topic = 'shopsrc.shop.order_items'))))
WHERE order_item_id IS NOT NULL
