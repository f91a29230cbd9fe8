-- Per day on which orders were placed: how many were shipped and delivered, and the mean hours until then.
WITH opened AS (SELECT order_id, valid_from AS placed FROM order_versions WHERE version = 1 AND operation = 'c'),
     reached AS (SELECT order_id, lower(trim(status, ' ')) AS status, arg_min({'at': valid_from}, version) AS first
                 FROM order_versions WHERE lower(trim(status, ' ')) IN ('shipped', 'delivered') GROUP BY ALL),
     timed AS (SELECT o.order_id, o.placed, s.first AS s, d.first AS d FROM opened o
               LEFT JOIN reached s ON s.order_id = o.order_id AND s.status = 'shipped'
               LEFT JOIN reached d ON d.order_id = o.order_id AND d.status = 'delivered')
SELECT CAST(placed AS DATE) AS day, count(*) AS orders, count(s) AS shipped, count(d) AS delivered,
       avg(epoch_us(s.at) - epoch_us(placed)) / 3.6e9 AS avg_hours_to_ship, avg(epoch_us(d.at) - epoch_us(placed)) / 3.6e9 AS avg_hours_to_deliver
FROM timed GROUP BY ALL
