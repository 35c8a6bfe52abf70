SELECT card, CASE WHEN choice_no > 12 THEN 'late' WHEN choice_no > 5 THEN 'middle' ELSE 'early' END AS stage,
       count(*) AS seen, count(*) FILTER (picked) AS picked, count(*) FILTER (NOT taken) AS skipped,
       count(*) FILTER (picked) / count(*) AS pick_rate
FROM _card_offers
WHERE card IS NOT NULL
GROUP BY card, stage
