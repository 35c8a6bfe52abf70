WITH picks AS (
    SELECT DISTINCT file_path, line_no, draft.picked AS pack, true AS drafted
    FROM (SELECT file_path, line_no, unnest(pack_choices) AS draft FROM _runs)
)
SELECT pack,
       count(*) FILTER (drafted) AS drafted_runs, avg(won) FILTER (drafted) AS drafted_win_rate,
       count(*) FILTER (drafted IS NULL) AS dealt_runs, avg(won) FILTER (drafted IS NULL) AS dealt_win_rate,
       (drafted_win_rate - dealt_win_rate)
           / nullif(sqrt(avg(won) * (1 - avg(won)) * (1 / drafted_runs + 1 / dealt_runs)), 0) AS z_score
FROM (SELECT *, CAST(victory AS INTEGER) AS won FROM _run_packs) LEFT JOIN picks USING (file_path, line_no, pack)
GROUP BY pack
