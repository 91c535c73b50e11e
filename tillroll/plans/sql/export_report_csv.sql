SELECT batch_id, category, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS sales,
       count(DISTINCT order_id) AS order_count, count(*) AS transaction_count
FROM clean_transactions GROUP BY batch_id, category
