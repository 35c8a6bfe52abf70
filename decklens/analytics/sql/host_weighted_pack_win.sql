SELECT pack, CAST(sum(played) AS BIGINT) AS runs, count(*) AS hosts, sum(won) / runs AS win_rate,
       avg(won / played) AS host_win_rate, max(played) / runs AS top_host_share
FROM (SELECT pack, host, count(*) AS played, count(*) FILTER (victory) AS won FROM _run_packs GROUP BY ALL)
WHERE host IS NOT NULL
GROUP BY pack
