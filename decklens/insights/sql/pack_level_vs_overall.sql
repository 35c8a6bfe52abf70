SELECT pack, ascension_level,
       ifnull(printf('%.2f', rate * 100), 'N/A') AS level_percent,
       printf('%.2f', win_rate * 100) AS overall_percent,
       CASE sign(TRY_CAST(level_percent AS DECIMAL(5, 2)) - CAST(overall_percent AS DECIMAL(5, 2)))
           WHEN -1 THEN 'below'
           WHEN 1 THEN 'above'
       END AS direction
FROM (SELECT pack, win_rate, CAST(unnest(range(21)) AS INTEGER) AS ascension_level FROM _pack_wins)
LEFT JOIN _pack_level_rates USING (pack, ascension_level)
