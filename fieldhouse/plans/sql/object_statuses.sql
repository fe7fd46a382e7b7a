-- The first failing check of each manifest entry, and the objects without an entry.
-- uses: current_manifest
SELECT object_key, key_prefix, table_name,
    CASE
        WHEN table_name IS NULL THEN 'no_manifest_row'
        WHEN content IS NULL THEN 'unreadable'
        WHEN octet_length(content) <> size_bytes THEN 'size_mismatch'
        WHEN content[:4] <> 'PAR1'::BLOB THEN 'bad_magic'
        WHEN sha256(content) <> sha256 THEN 'sha256_mismatch'
        ELSE 'ok'
    END AS status,
    size_bytes AS expected_size, octet_length(content) AS actual_size, status = 'ok' AS ok
FROM current_manifest FULL JOIN bucket_objects USING (object_key)
