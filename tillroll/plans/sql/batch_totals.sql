SELECT batch_id, count(*) AS batch_records, CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS batch_sales
FROM clean_transactions GROUP BY batch_id ORDER BY batch_id
