-- Per partition of the orders topic: messages = change rows + tombstones + dead letters.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_events WHERE topic = 'shopsrc.shop.orders'),
c AS (SELECT m."partition", m."offset", m.value, r.order_id IS NOT NULL AS is_change
      FROM m LEFT JOIN change_rows r ON r."partition" = m."partition" AND r."offset" = m."offset")
SELECT "partition", count(*)::BIGINT AS messages, count(*) FILTER (WHERE is_change)::BIGINT AS change_rows,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT is_change)::BIGINT AS dead_letters,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM c GROUP BY 1
