, named AS (SELECT DISTINCT batch_id, order_id, product_id, product_name FROM clean_transactions)
, orders_a AS (SELECT batch_id, product_id, count(DISTINCT order_id) AS orders_a FROM clean_transactions GROUP BY ALL)
, totals AS (SELECT batch_id, count(DISTINCT order_id) AS total_orders FROM clean_transactions GROUP BY batch_id)
, pairs AS (
    SELECT a.batch_id, a.product_id AS product_a_id, a.product_name AS product_a_name,
           b.product_id AS product_b_id, b.product_name AS product_b_name, count(*) AS pair_count
    FROM named a JOIN named b ON a.batch_id = b.batch_id AND a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT p.batch_id, product_a_id, product_a_name, product_b_id, product_b_name, pair_count,
       ((2 * pair_count * 10000 + t.total_orders) // (2 * t.total_orders)) / 10000.0 AS support,
       ((2 * pair_count * 10000 + o.orders_a) // (2 * o.orders_a)) / 10000.0 AS confidence
FROM pairs p
JOIN orders_a o ON o.batch_id = p.batch_id AND o.product_id = p.product_a_id
JOIN totals t ON t.batch_id = p.batch_id
WHERE pair_count >= 1 AND pair_count / o.orders_a >= 0.10
ORDER BY p.batch_id, pair_count DESC, confidence DESC, product_a_id, product_b_id
