SELECT file_path, status,
       CASE WHEN day_file THEN TRY_CAST(file_path[1:4] AS INTEGER) END AS year,
       CASE WHEN day_file THEN TRY_CAST(file_path[6:7] AS INTEGER) END AS month,
       ifnull(listed_size, recorded_size) AS size_bytes,
       ifnull(listed_time, recorded_time) AS mtime_s
FROM _file_status
