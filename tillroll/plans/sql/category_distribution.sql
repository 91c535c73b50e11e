SELECT category, count(*) AS category_records,
       CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS category_revenue
FROM clean_transactions GROUP BY category ORDER BY category_revenue DESC, category
