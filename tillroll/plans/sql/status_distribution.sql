SELECT order_status, count(*) AS status_count FROM clean_transactions GROUP BY order_status
ORDER BY status_count DESC, order_status
