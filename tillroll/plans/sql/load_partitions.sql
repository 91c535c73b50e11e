SELECT batch_id, count(*) AS record_count FROM clean_transactions GROUP BY batch_id
