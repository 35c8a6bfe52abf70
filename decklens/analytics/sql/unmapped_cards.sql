SELECT card, ifnull(pack, '') = '' AS lacks_pack, rarity IS NULL AS lacks_rarity, seen AS offers, copies
FROM _card_usage LEFT JOIN _catalogue USING (card)
WHERE lacks_pack OR lacks_rarity
