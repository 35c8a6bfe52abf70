WITH favourites AS (
    SELECT picked_hat
    FROM _runs
    WHERE picked_hat IS NOT NULL AND host IS NOT NULL
    GROUP BY host, picked_hat
    QUALIFY rank() OVER (PARTITION BY host ORDER BY count(*) DESC) = 1
)
SELECT picked_hat, count(*) AS runs, count(*) FILTER (victory) / count(*) AS win_rate, count(DISTINCT host) AS hosts,
       (SELECT count(*) FROM favourites WHERE picked_hat = worn.picked_hat) AS favourite_of
FROM _runs AS worn
WHERE picked_hat IS NOT NULL
GROUP BY picked_hat
