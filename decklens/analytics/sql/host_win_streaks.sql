SELECT host, count(*) AS runs, count(*) FILTER (victory) AS wins,
       max(streak) AS longest_streak, arg_max(streak, turn) AS current_streak,
       max(ascension_level) FILTER (victory) AS best_level
FROM (
    SELECT *, turn - max(CASE WHEN victory THEN 0 ELSE turn END) OVER (PARTITION BY host ORDER BY turn) AS streak
    FROM _host_history
)
GROUP BY host
