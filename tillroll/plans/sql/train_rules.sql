, items AS (SELECT DISTINCT batch_id, order_id, product_id FROM clean_transactions)
, orders_a AS (SELECT batch_id, product_id, count(*) AS orders_a FROM items GROUP BY ALL)
, pairs AS (
    SELECT a.batch_id, a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count
    FROM items a JOIN items b ON a.batch_id = b.batch_id AND a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT p.batch_id, product_a_id, product_b_id, pair_count,
       ((2 * pair_count * 10000 + o.orders_a) // (2 * o.orders_a)) / 10000.0 AS confidence
FROM pairs p JOIN orders_a o ON o.batch_id = p.batch_id AND o.product_id = p.product_a_id
WHERE pair_count >= 1 AND pair_count / o.orders_a >= 0.10
