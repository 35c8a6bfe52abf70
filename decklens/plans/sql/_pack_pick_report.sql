SELECT row_number() OVER (ORDER BY rates.pick_rate DESC, rates.pack NULLS LAST) AS row_no,
       replace(regexp_replace(pack, '(?s)^(.*)Pack.*$', '\1'), 'mod:', '') AS pack,
       picked, seen, printf('%.2f', pick_rate * 100) AS pick_rate
FROM _pack_picks AS rates
