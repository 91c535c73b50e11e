SELECT batch_id, count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS total_products
FROM clean_transactions GROUP BY batch_id
