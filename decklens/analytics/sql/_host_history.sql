-- Each host's timed runs without resends, numbered in order.
SELECT host, victory, ascension_level,
       row_number() OVER (PARTITION BY host ORDER BY epoch_time, file_path, line_no) AS turn
FROM (
    SELECT * FROM _runs
    WHERE host IS NOT NULL AND epoch_time IS NOT NULL
    QUALIFY play_id IS NULL
        OR row_number() OVER (PARTITION BY host, play_id ORDER BY epoch_time DESC, file_path DESC, line_no DESC) = 1
)
