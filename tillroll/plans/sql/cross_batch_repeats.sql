SELECT transaction_id, count(DISTINCT batch_id) AS batch_count, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM clean_transactions GROUP BY transaction_id HAVING count(DISTINCT batch_id) > 1
