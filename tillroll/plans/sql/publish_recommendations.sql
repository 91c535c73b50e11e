, named AS (SELECT DISTINCT batch_id, order_id, product_id, product_name FROM clean_transactions)
, orders_a AS (SELECT batch_id, product_id, count(DISTINCT order_id) AS orders_a FROM clean_transactions GROUP BY ALL)
, totals AS (
    SELECT batch_id, count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS total_products
    FROM clean_transactions GROUP BY batch_id
)
, pairs AS (
    SELECT a.batch_id, a.product_id AS product_a_id, count(*) AS pair_count
    FROM named a JOIN named b ON a.batch_id = b.batch_id AND a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.batch_id, a.product_id, a.product_name, b.product_id, b.product_name
)
, rules AS (
    SELECT p.batch_id, count(*) AS rule_count FROM pairs p
    JOIN orders_a o ON o.batch_id = p.batch_id AND o.product_id = p.product_a_id
    WHERE pair_count / o.orders_a >= 0.10
    GROUP BY p.batch_id
)
SELECT t.batch_id, t.total_orders, t.total_products, coalesce(r.rule_count, 0) AS rule_count
FROM totals t LEFT JOIN rules r USING (batch_id)
