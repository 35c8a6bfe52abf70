SELECT card, count(*) FILTER (run.victory) AS wins, count(*) AS total, wins / total AS win_rate
FROM _copies AS held JOIN _runs AS run ON held.play_id = run.play_id
GROUP BY card
