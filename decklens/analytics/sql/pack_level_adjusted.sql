SELECT pack, count(*) AS runs, count(*) FILTER (victory) AS wins,
       sum(win_rate) AS expected_wins, wins / nullif(expected_wins, 0) AS win_ratio
FROM _run_packs JOIN _level_wins USING (ascension_level)
GROUP BY pack
