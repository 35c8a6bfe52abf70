SELECT * EXCLUDE (total) FROM _pack_pivot WHERE total >= 100
