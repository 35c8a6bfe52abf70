SELECT card, pack, ifnull(rarity, 'Unknown') AS rarity FROM _catalogue WHERE pack <> ''
