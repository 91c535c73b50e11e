SELECT r.batch_id,
       CASE WHEN l.status IS NULL THEN 'new' WHEN l.status = 'FAILED' THEN 'failed'
            WHEN l.status = 'RUNNING' THEN 'running' ELSE lower(l.status) END AS reason,
       r.raw_records
FROM raw_counts r LEFT JOIN ledger_latest l USING (batch_id)
WHERE l.status IS NULL OR l.status <> 'SUCCESS'
