-- Orders messages with a value that give no change row, with the reason.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_events WHERE topic = 'shopsrc.shop.orders')
SELECT m.topic, m."partition", m."offset",
       CASE WHEN json_valid(decode(m.value)) AND json_type(decode(m.value)::JSON) = 'OBJECT'
            THEN 'keyless' ELSE 'malformed' END AS reason,
       m.key, m.value, m."timestamp"
FROM m LEFT JOIN change_rows r ON r."partition" = m."partition" AND r."offset" = m."offset"
WHERE m.value IS NOT NULL AND r.order_id IS NULL
