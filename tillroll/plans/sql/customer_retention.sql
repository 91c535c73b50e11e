, seen AS (SELECT DISTINCT customer_id, batch_id FROM clean_transactions)
, cohorts AS (SELECT customer_id, min(batch_id) AS cohort_batch FROM seen GROUP BY customer_id)
, sizes AS (SELECT cohort_batch, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_batch)
, weeks AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS n FROM (SELECT DISTINCT batch_id FROM seen))
, active AS (
    SELECT cohort_batch, batch_id, count(*) AS active_customers
    FROM seen JOIN cohorts USING (customer_id) GROUP BY cohort_batch, batch_id
)
SELECT s.cohort_batch, w.batch_id, CAST(w.n - f.n AS INTEGER) AS weeks_since, cohort_customers,
       coalesce(active_customers, 0) AS active_customers,
       ((2 * coalesce(active_customers, 0) * 10000 + cohort_customers) // (2 * cohort_customers)) / 100.0 AS retention_pct
FROM sizes s JOIN weeks f ON f.batch_id = s.cohort_batch JOIN weeks w ON w.n >= f.n
LEFT JOIN active a ON a.cohort_batch = s.cohort_batch AND a.batch_id = w.batch_id
