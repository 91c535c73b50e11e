SELECT file_path, line_no, batch_id, order_id, transaction_id, customer_id, transaction_date, product_id,
       product_name, category, quantity_str, unit_price_str, total_amount_str, payment_method, customer_age_str,
       customer_gender, city, order_status, rating_str,
       list_filter([
           CASE WHEN missing_order_id THEN 'missing_order_id' END,
           CASE WHEN missing_transaction_id THEN 'missing_transaction_id' END,
           CASE WHEN missing_customer_id THEN 'missing_customer_id' END,
           CASE WHEN missing_product_id THEN 'missing_product_id' END,
           CASE WHEN bad_date THEN 'bad_date' END,
           CASE WHEN bad_quantity THEN 'bad_quantity' END,
           CASE WHEN bad_unit_price THEN 'bad_unit_price' END,
           CASE WHEN bad_total_amount THEN 'bad_total_amount' END,
           CASE WHEN total_mismatch THEN 'total_mismatch' END], lambda r: r IS NOT NULL) AS reject_reasons
FROM validated WHERE NOT is_valid
