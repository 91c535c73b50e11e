, items AS (SELECT DISTINCT batch_id, order_id, product_id FROM clean_transactions)
, orders_a AS (SELECT batch_id, product_id, count(*) AS orders_a FROM items GROUP BY ALL)
, pairs AS (
    SELECT a.batch_id, a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count
    FROM items a JOIN items b ON a.batch_id = b.batch_id AND a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
, rules AS (
    SELECT p.*, o.orders_a, pair_count / o.orders_a AS share
    FROM pairs p JOIN orders_a o ON o.batch_id = p.batch_id AND o.product_id = p.product_a_id
    WHERE pair_count >= 1 AND pair_count / o.orders_a >= 0.10
)
, held AS (SELECT DISTINCT batch_id, customer_id, product_id FROM clean_transactions)
, offers AS (
    SELECT h.customer_id, r.*, row_number() OVER (
        PARTITION BY h.batch_id, h.customer_id, product_b_id ORDER BY share DESC, pair_count DESC, product_a_id) AS nth
    FROM held h JOIN rules r ON r.batch_id = h.batch_id AND r.product_a_id = h.product_id
    WHERE NOT EXISTS (
        SELECT 1 FROM held b WHERE b.batch_id = h.batch_id AND b.customer_id = h.customer_id AND b.product_id = r.product_b_id)
)
, placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY batch_id, customer_id ORDER BY share DESC, pair_count DESC, product_b_id) AS place
    FROM offers WHERE nth = 1
)
SELECT batch_id, customer_id, CAST(place AS INTEGER) AS rank, product_b_id AS product_id, product_a_id AS because_product_id,
       pair_count, ((2 * pair_count * 10000 + orders_a) // (2 * orders_a)) / 10000.0 AS confidence
FROM placed WHERE place <= 5
