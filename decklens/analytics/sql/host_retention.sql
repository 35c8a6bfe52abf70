WITH active AS (
    SELECT DISTINCT host, CAST(date_trunc('month', ts) AS DATE) AS played
    FROM _runs
    WHERE host IS NOT NULL AND epoch_time > 0
),
cohorts AS (
    SELECT host, min(played) AS cohort_month, count(*) OVER (PARTITION BY min(played)) AS size
    FROM active
    GROUP BY host
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, played) AS INTEGER) AS months_since,
       count(*) AS active_hosts, min(size) AS cohort_hosts, active_hosts / cohort_hosts AS retention
FROM active JOIN cohorts USING (host)
GROUP BY cohort_month, months_since
