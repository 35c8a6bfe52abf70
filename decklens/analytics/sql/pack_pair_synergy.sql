WITH rated AS (SELECT *, avg(CAST(victory AS INTEGER)) OVER (PARTITION BY pack) AS rate FROM _run_packs)
SELECT a.pack AS pack_a, b.pack AS pack_b, count(*) AS runs, count(*) FILTER (a.victory) AS wins,
       wins / runs AS win_rate, min(a.rate) AS rate_a, min(b.rate) AS rate_b,
       win_rate / nullif((rate_a + rate_b) / 2, 0) AS synergy
FROM rated AS a JOIN rated AS b USING (file_path, line_no)
WHERE a.pack < b.pack
GROUP BY a.pack, b.pack
HAVING runs >= 20
