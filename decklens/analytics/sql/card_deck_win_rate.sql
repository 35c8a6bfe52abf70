WITH cards AS (
    SELECT card, count(*) AS decks, count(*) FILTER (victory) AS wins, wins / decks AS win_rate,
           avg(copies) AS mean_copies, 1.96 * 1.96 / decks AS pull,
           1.96 * sqrt((win_rate * (1 - win_rate) + pull / 4) / decks) AS margin
    FROM _deck_cards
    GROUP BY card
)
SELECT * EXCLUDE (pull, margin),
       CASE WHEN wins = 0 THEN 0 ELSE (win_rate + pull / 2 - margin) / (1 + pull) END AS rate_low,
       CASE WHEN wins = decks THEN 1 ELSE (win_rate + pull / 2 + margin) / (1 + pull) END AS rate_high
FROM cards
