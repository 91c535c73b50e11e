, per AS (
    SELECT batch_id, category, CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) * 100 AS HUGEINT) AS cents
    FROM clean_transactions GROUP BY batch_id, category
), tot AS (
    SELECT batch_id, CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) * 100 AS HUGEINT) AS cents
    FROM clean_transactions GROUP BY batch_id
)
SELECT per.batch_id, per.category, per.cents / 100.0 AS sales,
       CASE WHEN tot.cents > 0 THEN ((2 * per.cents * 10000 + tot.cents) // (2 * tot.cents)) / 100.0 ELSE 0 END AS sales_pct
FROM per JOIN tot USING (batch_id)
