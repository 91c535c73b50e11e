-- Cleaning of landed order records (order_feed) into the clean transactions
-- table, and the latest run state of each batch (run_ledger).
WITH
path_parts AS (
    SELECT file_path,
           list_filter(string_split(file_path, '/'), lambda p: regexp_matches(p, '[0-9]{4}[-_]?[wW]')) AS hinted
    FROM (SELECT DISTINCT file_path FROM order_feed)
),
path_ids AS (
    SELECT file_path,
           list_transform(hinted, lambda p:
               CASE WHEN regexp_full_match(p, '([0-9]{4})[-_]?[wW]([0-9]{1,2})(\.[a-zA-Z0-9]+)?')
                    THEN regexp_extract(p, '^([0-9]{4})', 1) || '-W'
                         || lpad(regexp_extract(p, '^[0-9]{4}[-_]?[wW]([0-9]{1,2})', 1), 2, '0')
               END) AS ids
    FROM path_parts
),
path_batches AS (
    SELECT file_path,
           CASE WHEN len(ids) = 0 THEN NULL
                WHEN len(list_filter(ids, lambda x: x IS NULL)) > 0 THEN NULL
                WHEN len(list_distinct(ids)) = 1 THEN ids[1]
           END AS batch_id
    FROM path_ids
),
kept AS (
    SELECT f.*, pb.batch_id
    FROM order_feed f JOIN path_batches pb USING (file_path)
    WHERE NOT coalesce(
        lower(regexp_replace(f.order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'order_id'
        AND lower(regexp_replace(f.transaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'transaction_id',
        false)
),
normalized AS (
    SELECT file_path, line_no, batch_id,
        regexp_replace(coalesce(order_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS order_id,
        regexp_replace(coalesce(transaction_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS transaction_id,
        regexp_replace(coalesce(customer_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS customer_id,
        regexp_replace(coalesce(transaction_date, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS transaction_date,
        regexp_replace(coalesce(product_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS product_id,
        regexp_replace(coalesce(product_name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS product_name,
        regexp_replace(coalesce(category, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category,
        regexp_replace(regexp_replace(regexp_replace(coalesce(quantity, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '^"+|"+$', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS quantity_str,
        regexp_replace(regexp_replace(regexp_replace(coalesce(unit_price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '^"+|"+$', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS unit_price_str,
        regexp_replace(regexp_replace(regexp_replace(coalesce(total_amount, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '^"+|"+$', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS total_amount_str,
        regexp_replace(coalesce(payment_method, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS payment_method,
        regexp_replace(regexp_replace(regexp_replace(coalesce(customer_age, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '^"+|"+$', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS customer_age_str,
        regexp_replace(coalesce(customer_gender, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS customer_gender,
        regexp_replace(coalesce(city, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city,
        regexp_replace(coalesce(order_status, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS order_status,
        regexp_replace(regexp_replace(regexp_replace(coalesce(rating, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '^"+|"+$', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rating_str
    FROM kept
),
rule_parts AS (
    SELECT *,
        order_id = '' AS missing_order_id,
        transaction_id = '' AS missing_transaction_id,
        customer_id = '' AS missing_customer_id,
        product_id = '' AS missing_product_id,
        NOT regexp_full_match(transaction_date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') AS bad_date,
        NOT (regexp_full_match(quantity_str, '[0-9]+')
             AND coalesce(try_cast(quantity_str AS INTEGER) > 0, false)) AS bad_quantity,
        NOT (regexp_full_match(unit_price_str, '[0-9]+(\.[0-9]+)?')
             AND coalesce(try_cast(unit_price_str AS DOUBLE) > 0, false)) AS bad_unit_price,
        NOT (regexp_full_match(total_amount_str, '[0-9]+(\.[0-9]+)?')
             AND coalesce(try_cast(total_amount_str AS DOUBLE) > 0, false)) AS bad_total_amount
    FROM normalized
    WHERE batch_id IS NOT NULL
),
checked AS (
    SELECT *,
        NOT bad_quantity AND NOT bad_unit_price AND NOT bad_total_amount
            AND NOT coalesce(abs(try_cast(total_amount_str AS DOUBLE)
                - try_cast(quantity_str AS INTEGER) * try_cast(unit_price_str AS DOUBLE)) < 0.01, false)
            AS total_mismatch
    FROM rule_parts
),
validated AS (
    SELECT *,
        NOT (missing_order_id OR missing_transaction_id OR missing_customer_id OR missing_product_id
             OR bad_date OR bad_quantity OR bad_unit_price OR bad_total_amount OR total_mismatch) AS is_valid,
        (CASE WHEN customer_age_str <> '' THEN 1 ELSE 0 END)
            + (CASE WHEN rating_str <> '' THEN 1 ELSE 0 END) AS quality_score
    FROM checked
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY batch_id, transaction_id
                           ORDER BY quality_score DESC, file_path, line_no) AS rn,
        count(*) OVER (PARTITION BY batch_id, transaction_id) AS candidates
    FROM validated
    WHERE is_valid
),
clean_transactions AS (
    SELECT order_id, transaction_id, customer_id, transaction_date, product_id, product_name, category,
        CAST(quantity_str AS INTEGER) AS quantity,
        CAST(unit_price_str AS DOUBLE) AS unit_price,
        CAST(total_amount_str AS DOUBLE) AS total_amount,
        payment_method,
        CASE WHEN regexp_full_match(customer_age_str, '[0-9]+') THEN try_cast(customer_age_str AS INTEGER) END
            AS customer_age,
        customer_gender, city, order_status,
        CASE WHEN regexp_full_match(rating_str, '[0-9]+(\.[0-9]+)?') THEN CAST(rating_str AS DOUBLE) END AS rating,
        batch_id
    FROM ranked
    WHERE rn = 1
),
ledger_latest AS (
    SELECT batch_id, arg_max(status, seq) AS status, arg_max(clean_records, seq) AS clean_records, max(seq) AS last_seq
    FROM run_ledger
    GROUP BY batch_id
),
raw_counts AS (
    SELECT t.batch_id, count(k.line_no) AS raw_records
    FROM (SELECT f.file_path, f.line_no, b.batch_id FROM order_feed f JOIN path_batches b USING (file_path)) t
    LEFT JOIN kept k ON k.file_path = t.file_path AND k.line_no = t.line_no
    WHERE t.batch_id IS NOT NULL GROUP BY t.batch_id
)
