SELECT file_path, line_no, batch_id, is_valid FROM validated
