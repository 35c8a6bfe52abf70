SELECT row_number() OVER (ORDER BY rates.overall_win_rate DESC, rates.pack) AS row_no,
       replace(regexp_replace(pack, '(?s)^(.*)Pack.*$', '\1'), 'mod:', '') AS pack,
       ifnull(printf('%.2f', COLUMNS(* EXCLUDE (pack, total)) * 100), 'N/A')
FROM _pack_pivot AS rates
