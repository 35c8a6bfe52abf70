SELECT row_number() OVER (ORDER BY rates.win_rate DESC, rates.card) AS row_no,
       rarity,
       replace(regexp_replace(pack, '(?s)^(.*)Pack.*$', '\1'), 'mod:', '') AS pack,
       replace(card, 'mod:', '') AS card,
       wins, total, printf('%.2f', win_rate * 100) AS win_rate
FROM _card_wins AS rates JOIN _mapped_cards USING (card)
