SELECT batch_id, order_status, count(*) AS status_count,
       CASE order_status
           WHEN 'Completed' THEN 'Finalized & Delivered'
           WHEN 'Shipped' THEN 'In-Transit Fulfillment'
           WHEN 'Cancelled' THEN 'Non-Fulfilled / Excluded'
           WHEN 'Returned' THEN 'Post-Delivery Return'
           ELSE 'Observed Status'
       END AS audit_note
FROM clean_transactions GROUP BY batch_id, order_status
