SELECT DISTINCT batch_id, order_id, product_id FROM clean_transactions
