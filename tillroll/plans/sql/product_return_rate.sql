, agg AS (
    SELECT batch_id, product_id, count(*) AS order_lines,
           count(*) FILTER (WHERE order_status = 'Returned') AS returned_lines,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_lines
    FROM clean_transactions GROUP BY batch_id, product_id
)
SELECT batch_id, product_id, order_lines, returned_lines, cancelled_lines,
       ((2 * returned_lines * 10000 + order_lines) // (2 * order_lines)) / 100.0 AS return_rate_pct
FROM agg
