WITH months AS (
    SELECT pack, year, month, year * 12 + month AS serial, count(*) AS runs, count(*) FILTER (victory) AS wins
    FROM _run_packs
    GROUP BY ALL
)
SELECT pack, year, month, runs, wins / runs AS win_rate,
       runs / (SELECT count(*) FROM _runs WHERE year = own.year AND month = own.month) AS run_share,
       (
           SELECT sum(wins) / sum(runs) FROM months
           WHERE pack = own.pack AND serial BETWEEN own.serial - 2 AND own.serial
       ) AS rolling_win_rate,
       (SELECT wins / runs FROM months WHERE pack = own.pack AND serial = own.serial - 1) AS previous_win_rate
FROM months AS own
