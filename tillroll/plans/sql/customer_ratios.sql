, agg AS (
    SELECT batch_id, count(DISTINCT order_id) AS o, count(DISTINCT customer_id) AS c,
           CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) * 100 AS HUGEINT) AS cents
    FROM clean_transactions GROUP BY batch_id
)
SELECT batch_id,
       CASE WHEN c > 0 THEN ((2 * o * 100 + c) // (2 * c)) / 100.0 ELSE 0 END AS orders_per_customer,
       CASE WHEN c > 0 THEN ((2 * cents + c) // (2 * c)) / 100.0 ELSE 0 END AS sales_per_customer
FROM agg
