-- Messages of the included shop tables, labelled with schema and table.
SELECT key, value, topic, "partition", "offset", "timestamp",
       split_part(topic, '.', 2) AS schema_name, split_part(topic, '.', 3) AS table_name
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_events)
WHERE len(string_split(topic, '.')) = 3 AND split_part(topic, '.', 1) = 'shopsrc'
  AND split_part(topic, '.', 3) IN ('customers', 'products', 'orders', 'order_items')
