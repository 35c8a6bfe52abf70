WITH floors AS (
    SELECT ascension_level, floor_reached,
           CAST(sum(count(*)) OVER (PARTITION BY ascension_level ORDER BY floor_reached DESC) AS BIGINT) AS at_risk,
           count(killed_by) FILTER (NOT victory) AS deaths
    FROM _runs
    WHERE floor_reached >= 0
    GROUP BY ascension_level, floor_reached
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY ascension_level ORDER BY floor_reached) AS survival
FROM floors
