SELECT row_number() OVER (ORDER BY rates.pick_rate DESC, rates.card) AS row_no,
       rarity,
       replace(regexp_replace(pack, '(?s)^(.*)Pack.*$', '\1'), 'mod:', '') AS pack,
       replace(card, 'mod:', '') AS card,
       picked, seen, printf('%.2f', pick_rate * 100) AS pick_rate
FROM _card_picks AS rates JOIN _mapped_cards USING (card)
