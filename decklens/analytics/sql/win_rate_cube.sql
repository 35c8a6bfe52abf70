SELECT CAST(grouping(pmversion, "character", ascension_level, expansion_enabled) AS INTEGER) AS rolled_up,
       pmversion, "character", ascension_level, expansion_enabled,
       count(*) AS runs, count(*) FILTER (victory) AS wins, wins / runs AS win_rate,
       avg(playtime) FILTER (playtime > 0) AS mean_playtime
FROM _runs
GROUP BY CUBE (pmversion, "character", ascension_level, expansion_enabled)
HAVING runs > 0
