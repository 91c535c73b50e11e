SELECT file_path, line_no, batch_id, order_id, transaction_id, customer_id, transaction_date, product_id,
       product_name, category, quantity_str, unit_price_str, total_amount_str, payment_method, customer_age_str,
       customer_gender, city, order_status, rating_str
FROM normalized
