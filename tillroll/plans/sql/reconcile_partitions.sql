, tab AS (
    SELECT batch_id, count(*) AS table_records, count(DISTINCT transaction_id) AS distinct_transactions
    FROM clean_transactions GROUP BY batch_id
)
, joined AS (
    SELECT coalesce(t.batch_id, l.batch_id) AS batch_id, coalesce(t.table_records, 0) AS table_records,
           coalesce(t.distinct_transactions, 0) AS distinct_transactions,
           CASE WHEN l.status = 'SUCCESS' THEN l.clean_records END AS ledger_clean_records,
           coalesce(l.status = 'SUCCESS', false) AS success
    FROM tab t FULL OUTER JOIN ledger_latest l ON t.batch_id = l.batch_id
    WHERE t.batch_id IS NOT NULL OR l.status = 'SUCCESS'
)
SELECT batch_id, table_records, distinct_transactions, ledger_clean_records,
       CASE WHEN table_records > 0 AND NOT success THEN 'orphan_partition'
            WHEN success AND table_records = 0 THEN 'missing_data'
            WHEN table_records = distinct_transactions AND distinct_transactions = ledger_clean_records THEN 'match'
            ELSE 'mismatch' END AS state
FROM joined
