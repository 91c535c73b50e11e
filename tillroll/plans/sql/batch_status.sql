, events AS (SELECT DISTINCT * FROM run_ledger)
SELECT batch_id, arg_max(input_path, seq) AS input_path, arg_max(start_time, seq) AS start_time,
       arg_max(end_time, seq) AS end_time, arg_max(input_records, seq) AS input_records,
       arg_max(clean_records, seq) AS clean_records, arg_max(rejected_records, seq) AS rejected_records,
       arg_max(status, seq) AS status, arg_max(error_message, seq) AS error_message, max(seq) AS last_seq,
       count(DISTINCT start_time) AS runs
FROM events GROUP BY batch_id
