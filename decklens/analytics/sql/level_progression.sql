SELECT ascension_level, count(*) AS hosts_tried, count(attempts) AS hosts_cleared,
       avg(attempts) AS mean_attempts, quantile_cont(attempts, 0.5) AS median_attempts
FROM (
    SELECT host, ascension_level, min(attempt) FILTER (victory) AS attempts
    FROM (SELECT *, row_number() OVER (PARTITION BY host, ascension_level ORDER BY turn) AS attempt FROM _host_history)
    GROUP BY ALL
)
GROUP BY ascension_level
