SELECT batch_id, transaction_id, file_path, line_no, quality_score, candidates FROM ranked WHERE rn = 1
