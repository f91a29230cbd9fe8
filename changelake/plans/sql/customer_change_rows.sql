-- Change rows of the customers envelope topic.
SELECT * FROM (
  SELECT coalesce(
           CASE WHEN json_type(j, '$.after.customer_id') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(j, '$.after.customer_id') AS BIGINT) END,
           CASE WHEN json_type(j, '$.before.customer_id') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(j, '$.before.customer_id') AS BIGINT) END) AS customer_id,
         CASE WHEN json_type(j, '$.after.email') = 'VARCHAR' THEN json_extract_string(j, '$.after.email') END AS email,
         CASE WHEN json_type(j, '$.after.first_name') = 'VARCHAR' THEN json_extract_string(j, '$.after.first_name') END AS first_name,
         CASE WHEN json_type(j, '$.after.last_name') = 'VARCHAR' THEN json_extract_string(j, '$.after.last_name') END AS last_name,
         CASE WHEN json_type(j, '$.after.phone') = 'VARCHAR' THEN json_extract_string(j, '$.after.phone') END AS phone,
         CASE WHEN json_type(j, '$.after.created_at') IN ('UBIGINT', 'BIGINT') THEN make_timestamp(try_cast(json_extract_string(j, '$.after.created_at') AS BIGINT)) END AS created_at,
         CASE WHEN json_type(j, '$.after.updated_at') IN ('UBIGINT', 'BIGINT') THEN make_timestamp(try_cast(json_extract_string(j, '$.after.updated_at') AS BIGINT)) END AS updated_at,
         CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS operation,
         CASE WHEN json_type(j, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
              THEN make_timestamp(try_cast(json_extract_string(j, '$.ts_ms') AS BIGINT) * 1000) END AS event_time,
         "partition", "offset"
  FROM (SELECT *, CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
        FROM (SELECT *, decode(value) AS t
              FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_events
                    WHERE topic = 'shopsrc.shop.customers'))))
WHERE customer_id IS NOT NULL
