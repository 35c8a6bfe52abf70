WITH releases AS (
    SELECT pack, pmversion, count(*) AS runs, count(*) FILTER (victory) AS wins
    FROM _run_packs
    WHERE regexp_full_match(pmversion, '[0-9]{1,9}([.][0-9]{1,9}){2}')
    GROUP BY ALL
    HAVING runs >= 20
),
steps AS (
    SELECT *, lag(pmversion) OVER in_order AS previous_version,
           wins / runs - lag(wins / runs) OVER in_order AS rate_change,
           (wins + lag(wins) OVER in_order) / (runs + lag(runs) OVER in_order) AS pooled,
           1 / runs + 1 / lag(runs) OVER in_order AS inverse_sizes
    FROM releases
    WINDOW in_order AS (PARTITION BY pack ORDER BY CAST(string_split(pmversion, '.') AS INTEGER[]), pmversion)
)
SELECT * EXCLUDE (pooled, inverse_sizes),
       rate_change / nullif(sqrt(pooled * (1 - pooled) * inverse_sizes), 0) AS z_score
FROM steps
