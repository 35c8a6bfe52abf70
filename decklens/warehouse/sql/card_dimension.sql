SELECT card, pack, ifnull(rarity, 'Unknown') AS rarity,
       replace(card, 'mod:', '') AS card_label,
       replace(regexp_replace(pack, '(?s)^(.*)Pack.*$', '\1'), 'mod:', '') AS pack_label
FROM _catalogue
