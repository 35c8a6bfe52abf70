SELECT row_number() OVER (ORDER BY rates.win_rate DESC, rates.pack) AS row_no,
       replace(regexp_replace(pack, '(?s)^(.*)Pack.*$', '\1'), 'mod:', '') AS pack,
       wins, total, printf('%.2f', win_rate * 100) AS win_rate
FROM _pack_wins AS rates
