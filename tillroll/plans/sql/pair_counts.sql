, items AS (SELECT DISTINCT batch_id, order_id, product_id FROM clean_transactions)
SELECT a.batch_id, a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count
FROM items a JOIN items b ON a.batch_id = b.batch_id AND a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.batch_id, a.product_id, b.product_id
