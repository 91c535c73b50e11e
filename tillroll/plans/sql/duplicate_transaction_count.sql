SELECT count(*) AS duplicate_transaction_count
FROM (SELECT transaction_id FROM clean_transactions GROUP BY transaction_id HAVING count(*) > 1)
