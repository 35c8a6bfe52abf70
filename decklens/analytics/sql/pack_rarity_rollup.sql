SELECT pack, rarity, CAST(sum(seen) AS BIGINT) AS seen, CAST(sum(picked) AS BIGINT) AS picked,
       sum(picked) / nullif(sum(seen), 0) AS pick_rate,
       CAST(sum(copies) AS BIGINT) AS copies, sum(won_copies) / nullif(sum(copies), 0) AS win_rate
FROM _card_usage JOIN _mapped_cards USING (card)
GROUP BY ROLLUP (pack, rarity)
HAVING count(*) > 0
