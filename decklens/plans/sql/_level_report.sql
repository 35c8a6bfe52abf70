WITH shown AS (
    SELECT NULL AS level, count(*) FILTER (victory) AS won, count(*) AS total FROM _runs
    UNION ALL
    SELECT ascension_level, won, total FROM _level_wins WHERE total > 1
)
SELECT row_number() OVER (ORDER BY level NULLS FIRST) AS row_no,
       ifnull(CAST(level AS VARCHAR), 'Overall') AS ascension_level,
       won, total, printf('%.2f', won / greatest(total, 1) * 100) AS win_rate
FROM shown
