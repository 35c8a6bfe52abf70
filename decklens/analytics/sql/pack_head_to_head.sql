SELECT least(winner, loser) AS pack_a, greatest(winner, loser) AS pack_b,
       count(*) FILTER (winner < loser) AS a_over_b, count(*) FILTER (winner > loser) AS b_over_a,
       a_over_b / count(*) AS a_share
FROM (
    SELECT draft.picked AS winner, unnest(list_distinct(draft.not_picked)) AS loser
    FROM (SELECT unnest(pack_choices) AS draft FROM _runs)
)
WHERE winner <> loser
GROUP BY pack_a, pack_b
