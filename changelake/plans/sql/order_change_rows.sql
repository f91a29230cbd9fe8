-- Change rows of the orders envelope topic, one per distinct message with a 64-bit key.
SELECT * FROM (
  SELECT coalesce(
           CASE WHEN json_type(j, '$.after.order_id') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(j, '$.after.order_id') AS BIGINT) END,
           CASE WHEN json_type(j, '$.before.order_id') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(j, '$.before.order_id') AS BIGINT) END) AS order_id,
         CASE WHEN json_type(j, '$.after.customer_id') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(json_extract_string(j, '$.after.customer_id') AS BIGINT) END AS customer_id,
         CASE WHEN json_type(j, '$.after.order_date') IN ('UBIGINT', 'BIGINT')
              THEN make_timestamp(try_cast(json_extract_string(j, '$.after.order_date') AS BIGINT)) END AS order_date,
         CASE WHEN json_type(j, '$.after.status') = 'VARCHAR' THEN json_extract_string(j, '$.after.status') END AS status,
         CASE WHEN json_type(j, '$.after.total_amount') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.after.total_amount'),
                                     '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               AND length(json_extract_string(j, '$.after.total_amount')) BETWEEN 4 AND 12
              THEN (SELECT CASE WHEN abs(v) < 10000000000 THEN (v / 100.0)::DECIMAL(10, 2)::DOUBLE END
                    FROM (SELECT CASE WHEN substr(h, 1, 1) IN ('8', '9', 'A', 'B', 'C', 'D', 'E', 'F')
                                      THEN ('0x' || h)::UBIGINT::HUGEINT - (2::HUGEINT ** (4 * length(h)))::HUGEINT
                                      ELSE ('0x' || h)::UBIGINT::HUGEINT END AS v
                          FROM (SELECT hex(try(from_base64(json_extract_string(j, '$.after.total_amount')))) AS h)))
         END AS total_amount,
         CASE WHEN json_type(j, '$.after.shipping_address') = 'VARCHAR'
              THEN json_extract_string(j, '$.after.shipping_address') END AS shipping_address,
         CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS operation,
         CASE WHEN json_type(j, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
              THEN make_timestamp(try_cast(json_extract_string(j, '$.ts_ms') AS BIGINT) * 1000) END AS event_time,
         "partition", "offset", "timestamp"
  FROM (SELECT *, CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
        FROM (SELECT *, decode(value) AS t
              FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_events
                    WHERE topic = 'shopsrc.shop.orders'))))
WHERE order_id IS NOT NULL
