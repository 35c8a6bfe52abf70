SELECT pack, count(*) FILTER (victory) AS wins, count(*) AS total, wins / total AS win_rate
FROM _pack_matches
GROUP BY pack
