SELECT ascension_level, count(*) FILTER (victory) AS won, count(*) AS total, won / total AS win_rate
FROM _runs
GROUP BY ascension_level
