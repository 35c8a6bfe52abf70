SELECT card, count(*) FILTER (picked) AS picked, count(*) AS seen, count(*) FILTER (picked) / count(*) AS pick_rate
FROM _card_offers
GROUP BY card
