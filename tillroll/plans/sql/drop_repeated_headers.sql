SELECT file_path, line_no FROM kept
