SELECT file_path, listed_size AS size_bytes, listed_time AS mtime_s,
       CASE WHEN recorded THEN 'replaced' ELSE 'inserted' END AS action
FROM _file_status
WHERE status IN ('new', 'changed')
UNION ALL
SELECT file_path, recorded_size, recorded_time, 'kept'
FROM _file_status
WHERE recorded AND status <> 'changed'
