SELECT ifnull(picked_pack, not_picked_pack) AS pack,
       count(picked_pack) AS picked, count(*) AS seen, picked / seen AS pick_rate
FROM _pack_offers
GROUP BY pack
