, reasons AS (
    SELECT batch_id, unnest([
           CASE WHEN missing_order_id THEN 'missing_order_id' END,
           CASE WHEN missing_transaction_id THEN 'missing_transaction_id' END,
           CASE WHEN missing_customer_id THEN 'missing_customer_id' END,
           CASE WHEN missing_product_id THEN 'missing_product_id' END,
           CASE WHEN bad_date THEN 'bad_date' END,
           CASE WHEN bad_quantity THEN 'bad_quantity' END,
           CASE WHEN bad_unit_price THEN 'bad_unit_price' END,
           CASE WHEN bad_total_amount THEN 'bad_total_amount' END,
           CASE WHEN total_mismatch THEN 'total_mismatch' END]) AS reason
    FROM validated WHERE NOT is_valid
)
SELECT batch_id, reason, count(*) AS records FROM reasons WHERE reason IS NOT NULL GROUP BY batch_id, reason
