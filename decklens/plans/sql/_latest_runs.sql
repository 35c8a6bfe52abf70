-- The last record of each play id.
SELECT file_path, line_no, play_id, host, victory,
       count(*) OVER same_id AS copies,
       count(DISTINCT victory) OVER same_id > 1 AS conflicting
FROM _runs
WHERE play_id IS NOT NULL
WINDOW same_id AS (PARTITION BY play_id)
QUALIFY row_number() OVER (same_id ORDER BY epoch_time DESC NULLS LAST, file_path DESC, line_no DESC) = 1
