-- Base64 order amounts of distinct messages decoded to DECIMAL(10,2).
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(value) AS t
           FROM change_events WHERE topic = 'shopsrc.shop.orders' AND value IS NOT NULL),
a AS (SELECT "partition", "offset", json_extract_string(t::JSON, '$.after.total_amount') AS amount_text
      FROM m WHERE json_valid(t) AND json_type(t::JSON, '$.after.total_amount') = 'VARCHAR'),
h AS (SELECT *, CASE WHEN regexp_full_match(amount_text, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                      AND length(amount_text) BETWEEN 4 AND 12
                     THEN hex(try(from_base64(amount_text))) END AS hx FROM a)
SELECT "partition", "offset", amount_text,
       CASE WHEN v IS NOT NULL AND abs(v) < 10000000000 THEN (v / 100)::DECIMAL(10, 2) END AS amount
FROM (SELECT *, CASE WHEN hx IS NULL OR hx = '' THEN NULL
                     WHEN substr(hx, 1, 1) IN ('8', '9', 'A', 'B', 'C', 'D', 'E', 'F')
                     THEN ('0x' || hx)::UBIGINT::HUGEINT - (2::HUGEINT ** (4 * length(hx)))::HUGEINT
                     ELSE ('0x' || hx)::UBIGINT::HUGEINT END AS v FROM h)
