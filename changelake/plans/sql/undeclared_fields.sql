-- Fields outside the declared order schemas, per topic and location.
WITH env AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", decode(value) AS t
             FROM change_events WHERE topic = 'shopsrc.shop.orders' AND value IS NOT NULL),
flat AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", decode(value) AS t
         FROM flat_events WHERE topic = 'shopflat.shop.orders' AND value IS NOT NULL),
cols AS (SELECT ['order_id', 'customer_id', 'order_date', 'status', 'total_amount', 'shipping_address',
                 'created_at', 'updated_at'] AS c),
f AS (
  SELECT topic, "timestamp", 'top' AS location, unnest(json_keys(t::JSON)) AS field_name,
         ['before', 'after', 'op', 'ts_ms'] AS declared
  FROM env WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'
  UNION ALL
  SELECT topic, "timestamp", 'before', unnest(json_keys(t::JSON, '$.before')), (SELECT c FROM cols)
  FROM env WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT' AND json_type(t::JSON, '$.before') = 'OBJECT'
  UNION ALL
  SELECT topic, "timestamp", 'after', unnest(json_keys(t::JSON, '$.after')), (SELECT c FROM cols)
  FROM env WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT' AND json_type(t::JSON, '$.after') = 'OBJECT'
  UNION ALL
  SELECT topic, "timestamp", 'top', unnest(json_keys(t::JSON)), (SELECT c FROM cols)
  FROM flat WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT')
SELECT topic, location, field_name, count(*)::BIGINT AS messages, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM f WHERE NOT list_contains(declared, field_name) GROUP BY 1, 2, 3
