WITH pauses AS (
    SELECT host, epoch_time, ts, victory,
           epoch_time - lag(epoch_time) OVER (PARTITION BY host ORDER BY epoch_time) AS pause
    FROM _runs
    WHERE host IS NOT NULL AND epoch_time IS NOT NULL
)
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS runs, count(*) FILTER (victory) AS wins
FROM (SELECT *, count(*) FILTER (pause > 7200) OVER (PARTITION BY host ORDER BY epoch_time) AS sitting FROM pauses)
GROUP BY host, sitting
