SELECT * FROM _latest_runs
UNION ALL
SELECT file_path, line_no, play_id, host, victory, 1, false FROM _runs WHERE play_id IS NULL
