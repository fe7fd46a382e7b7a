-- The latest upload per key prefix and table.
SELECT key_prefix, table_name, object_key, bucket, endpoint, sha256,
    nullif(trim(etag, '"'), '') AS etag, size_bytes, row_count, uploaded_at,
    count(DISTINCT upload_id) OVER (PARTITION BY key_prefix, table_name) AS uploads
FROM upload_log
QUALIFY row_number() OVER (
    PARTITION BY key_prefix, table_name ORDER BY uploaded_at DESC, upload_id DESC
) = 1
