SELECT card,
       count(*) FILTER (took) AS taken_runs, avg(won) FILTER (took) AS taken_win_rate,
       count(*) FILTER (NOT took) AS passed_runs, avg(won) FILTER (NOT took) AS passed_win_rate
FROM (
    SELECT file_path, line_no, card, CAST(victory AS INTEGER) AS won, bool_or(picked) AS took
    FROM _card_offers
    GROUP BY ALL
)
WHERE card IS NOT NULL
GROUP BY card
