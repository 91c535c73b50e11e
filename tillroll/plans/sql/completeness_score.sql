SELECT file_path, line_no, batch_id, quality_score FROM validated WHERE is_valid
