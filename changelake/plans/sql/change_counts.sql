-- Change events per shop table, UTC commit day and operation.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, decode(value) AS t FROM change_events
           WHERE topic IN ('shopsrc.shop.orders', 'shopsrc.shop.customers', 'shopsrc.shop.products',
                           'shopsrc.shop.order_items') AND value IS NOT NULL),
j AS (SELECT topic, t::JSON AS j FROM m WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT')
SELECT split_part(topic, '.', 3) AS table_name,
       CASE WHEN json_type(j, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
            THEN CAST(make_timestamp(json_extract_string(j, '$.ts_ms')::BIGINT * 1000) AS DATE) END AS day,
       json_extract_string(j, '$.op') AS operation, count(*)::BIGINT AS events
FROM j WHERE json_type(j, '$.op') = 'VARCHAR' GROUP BY 1, 2, 3
