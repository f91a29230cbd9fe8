-- E-mails shared by several customers once case and outer white space are ignored.
WITH t AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email, email, customer_id
           FROM (SELECT DISTINCT * FROM shop_customers) WHERE email IS NOT NULL),
per_text AS (SELECT normalized_email, email, count(DISTINCT customer_id) AS k FROM t GROUP BY 1, 2)
SELECT normalized_email, count(DISTINCT customer_id)::BIGINT AS customers,
       (SELECT count(*) FROM per_text p WHERE p.normalized_email = t.normalized_email)::BIGINT AS variants,
       (SELECT max(k) > 1 FROM per_text p WHERE p.normalized_email = t.normalized_email) AS exact_duplicate
FROM t GROUP BY normalized_email HAVING count(DISTINCT customer_id) >= 2
