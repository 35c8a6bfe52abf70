SELECT ascension_level,
       CAST(row_number() OVER (PARTITION BY ascension_level ORDER BY count(*) DESC, killed_by) AS INTEGER) AS place,
       killed_by, count(*) AS deaths,
       count(*) / sum(count(*)) OVER (PARTITION BY ascension_level) AS share,
       avg(floor_reached) AS mean_floor
FROM _runs
WHERE NOT victory AND killed_by IS NOT NULL
GROUP BY ascension_level, killed_by
QUALIFY place <= 5
