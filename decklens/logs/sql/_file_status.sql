-- Each listed or recorded file, with both of its signatures.
WITH files AS (
    SELECT file_path, listing.size_bytes AS listed_size,
           mtime_ns // 1000000000 - CAST(mtime_ns % 1000000000 < 0 AS INTEGER) AS listed_time,
           mtime_s AS recorded_time, ledger.size_bytes AS recorded_size,
           ledger.file_path IS NOT NULL AS recorded,
           regexp_full_match(file_path, '[0-9]{4}/[0-9]{2}/[^/]+') AND file_path NOT LIKE '%.cleaning' AS day_file
    FROM log_files AS listing FULL JOIN ingested_files AS ledger USING (file_path)
)
SELECT *, CASE
    WHEN listed_size IS NULL THEN 'deleted'
    WHEN NOT day_file THEN 'ignored'
    WHEN NOT recorded THEN 'new'
    WHEN listed_size = recorded_size AND listed_time = recorded_time THEN 'unchanged'
    ELSE 'changed'
END AS status
FROM files
