WITH clean AS (
    SELECT pack, count(*) AS runs, count(*) FILTER (victory) / count(*) AS clean_rate
    FROM _run_packs SEMI JOIN _latest_runs USING (file_path, line_no)
    GROUP BY pack
)
SELECT pack, total AS reported_total, win_rate AS reported_rate, ifnull(runs, 0) AS clean_total, clean_rate
FROM _pack_wins LEFT JOIN clean USING (pack)
