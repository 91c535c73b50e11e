SELECT batch_id, product_id, count(DISTINCT order_id) AS orders_a FROM clean_transactions GROUP BY batch_id, product_id
