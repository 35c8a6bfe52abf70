SELECT pack, ascension_level, count(*) FILTER (victory) / count(*) AS rate FROM _pack_matches GROUP BY ALL
