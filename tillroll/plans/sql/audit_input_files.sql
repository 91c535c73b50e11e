, split AS (
    SELECT file_path, size_bytes,
           CASE WHEN body = '' THEN []
                WHEN suffix(body, chr(10)) THEN string_split(body, chr(10))[1:-2]
                ELSE string_split(body, chr(10)) END AS lines
    FROM landed_files
)
SELECT file_path, size_bytes,
       len(list_filter(lines[2:], lambda l: NOT regexp_matches(lower(l), '^("order_id"|order_id)(,|\t|$)'))) AS data_lines,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN (CASE WHEN length(coalesce(lines[1], '')) > 0 THEN 1 ELSE 0 END)
                 + (CASE WHEN length(coalesce(lines[2], '')) > 0 THEN 1 ELSE 0 END) < 2 THEN 'no_data'
            WHEN NOT (contains(coalesce(lines[1], ''), 'order_id') AND contains(coalesce(lines[1], ''), 'transaction_id')
                      AND contains(coalesce(lines[1], ''), 'customer_id')) THEN 'bad_header'
            ELSE 'ok' END AS verdict
FROM split
