SELECT card, CAST(sum(copies) AS BIGINT) AS copies, sum(upgraded) / sum(copies) AS upgraded_share,
       max(max_upgrade) AS max_upgrade,
       count(*) FILTER (upgraded > 0) AS upgraded_decks,
       avg(CAST(victory AS INTEGER)) FILTER (upgraded > 0) AS upgraded_win_rate,
       count(*) FILTER (upgraded = 0) AS plain_decks,
       avg(CAST(victory AS INTEGER)) FILTER (upgraded = 0) AS plain_win_rate
FROM _deck_cards
GROUP BY card
