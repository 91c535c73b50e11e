, all_paths AS (
    SELECT file_path FROM order_feed UNION SELECT file_path FROM landed_files
)
, parts AS (
    SELECT file_path,
           list_filter(string_split(file_path, '/'), lambda p: regexp_matches(p, '[0-9]{4}[-_]?[wW]')) AS hinted
    FROM all_paths
)
, ids AS (
    SELECT file_path,
           list_transform(hinted, lambda p:
               CASE WHEN regexp_full_match(p, '([0-9]{4})[-_]?[wW]([0-9]{1,2})(\.[a-zA-Z0-9]+)?')
                    THEN regexp_extract(p, '^([0-9]{4})', 1) || '-W'
                         || lpad(regexp_extract(p, '^[0-9]{4}[-_]?[wW]([0-9]{1,2})', 1), 2, '0')
               END) AS ids
    FROM parts
)
SELECT file_path,
       CASE WHEN len(ids) = 0 THEN NULL
            WHEN len(list_filter(ids, lambda x: x IS NULL)) > 0 THEN NULL
            WHEN len(list_distinct(ids)) = 1 THEN ids[1]
       END AS batch_id
FROM ids
