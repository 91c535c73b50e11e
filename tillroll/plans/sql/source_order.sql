SELECT file_path, line_no, batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY file_path, line_no) AS source_order
FROM validated WHERE is_valid
