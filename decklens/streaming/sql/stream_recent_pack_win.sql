SELECT CAST(date_trunc('week', ts) AS DATE) - days_back AS period_start, pack,
       count(*) AS runs, count(*) FILTER (victory) AS wins, wins / runs AS win_rate
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM _run_packs WHERE ts IS NOT NULL)
GROUP BY period_start, pack
