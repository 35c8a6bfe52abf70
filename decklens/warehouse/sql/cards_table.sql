SELECT play_id, year, month, 'choice' AS context, card AS card_id, picked FROM _card_offers
UNION ALL
SELECT play_id, year, month, 'final', card, NULL FROM _copies
