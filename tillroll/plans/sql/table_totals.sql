SELECT count(*) AS total_records, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_sales,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM clean_transactions
