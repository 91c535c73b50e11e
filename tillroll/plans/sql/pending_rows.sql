, pending AS (
    SELECT r.batch_id FROM raw_counts r LEFT JOIN ledger_latest l USING (batch_id)
    WHERE l.status IS NULL OR l.status <> 'SUCCESS'
)
SELECT f.file_path, f.line_no, pb.batch_id
FROM order_feed f JOIN path_batches pb USING (file_path)
WHERE pb.batch_id IN (SELECT batch_id FROM pending)
