, items AS (SELECT DISTINCT batch_id, order_id, product_id FROM clean_transactions)
, orders_a AS (SELECT batch_id, product_id, count(*) AS orders_a FROM items GROUP BY ALL)
, pairs AS (
    SELECT a.batch_id, a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count
    FROM items a JOIN items b ON a.batch_id = b.batch_id AND a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
, rules AS (
    SELECT p.batch_id, product_a_id, product_b_id FROM pairs p
    JOIN orders_a o ON o.batch_id = p.batch_id AND o.product_id = p.product_a_id
    WHERE pair_count >= 1 AND pair_count / o.orders_a >= 0.10
)
, trained AS (
    SELECT batch_id FROM ledger_latest WHERE status = 'SUCCESS' AND regexp_full_match(batch_id, '[0-9]{4}-W[0-9]{2}')
)
, priors AS (
    SELECT e.batch_id AS eval_batch, (SELECT max(t.batch_id) FROM trained t WHERE t.batch_id < e.batch_id) AS train_batch
    FROM (SELECT DISTINCT batch_id FROM clean_transactions) e
)
, instances AS (
    SELECT pr.eval_batch, h.order_id, r.product_b_id,
           EXISTS (SELECT 1 FROM items x WHERE x.batch_id = pr.eval_batch AND x.order_id = h.order_id
                   AND x.product_id = r.product_b_id) AS is_hit
    FROM priors pr JOIN rules r ON r.batch_id = pr.train_batch
    JOIN items h ON h.batch_id = pr.eval_batch AND h.product_id = r.product_a_id
)
, counts AS (
    SELECT pr.eval_batch, pr.train_batch,
           CASE WHEN pr.train_batch IS NULL THEN 0 ELSE (SELECT count(*) FROM rules r WHERE r.batch_id = pr.train_batch) END
               AS rules_evaluated,
           (SELECT count(*) FROM instances i WHERE i.eval_batch = pr.eval_batch) AS recommendations_tested,
           (SELECT count(*) FROM instances i WHERE i.eval_batch = pr.eval_batch AND i.is_hit) AS hits
    FROM priors pr
)
SELECT 'Temporal Holdout' AS evaluation_method, train_batch, eval_batch, rules_evaluated, recommendations_tested, hits,
       CASE WHEN train_batch IS NOT NULL AND rules_evaluated > 0 AND recommendations_tested > 0
            THEN ((2 * hits * 10000 + recommendations_tested) // (2 * recommendations_tested)) / 100.0 END AS hit_rate_pct,
       CASE WHEN train_batch IS NULL THEN 'Insufficient historical training data'
            WHEN rules_evaluated = 0 THEN 'Zero recommendation rules met threshold in historical training batch'
            WHEN recommendations_tested = 0 THEN 'Historical rule antecedents were not purchased in holdout batch orders'
            ELSE 'Evaluation completed' END AS status_note
FROM counts ORDER BY eval_batch
