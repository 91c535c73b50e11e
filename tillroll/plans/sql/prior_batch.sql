, evals AS (SELECT DISTINCT batch_id FROM clean_transactions)
, trained AS (
    SELECT batch_id FROM ledger_latest WHERE status = 'SUCCESS' AND regexp_full_match(batch_id, '[0-9]{4}-W[0-9]{2}')
)
SELECT e.batch_id AS eval_batch, (SELECT max(t.batch_id) FROM trained t WHERE t.batch_id < e.batch_id) AS train_batch
FROM evals e
