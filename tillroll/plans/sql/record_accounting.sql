, counts AS (
    SELECT r.batch_id, r.raw_records,
           (SELECT count(*) FROM clean_transactions c WHERE c.batch_id = r.batch_id) AS clean_records,
           (SELECT count(*) FROM validated v WHERE v.batch_id = r.batch_id AND NOT v.is_valid) AS invalid_records,
           (SELECT count(*) FROM ranked k WHERE k.batch_id = r.batch_id AND k.rn > 1) AS duplicate_records
    FROM raw_counts r
)
SELECT batch_id, raw_records, clean_records, invalid_records, duplicate_records,
       raw_records - clean_records - invalid_records - duplicate_records AS difference,
       CASE WHEN raw_records > 0 THEN ((20000 * clean_records + raw_records) // (2 * raw_records)) / 100.0 ELSE 0 END
           AS clean_pct,
       raw_records - clean_records - invalid_records - duplicate_records = 0 AND clean_records > 0 AS passed
FROM counts
