SELECT CAST(ts AS DATE) AS play_date, pmversion, count(*) AS runs,
       count(*) FILTER (expansion_enabled) AS with_expansion,
       count(*) / sum(count(*)) OVER (PARTITION BY play_date) AS version_share
FROM _runs
WHERE ts IS NOT NULL
GROUP BY play_date, pmversion
