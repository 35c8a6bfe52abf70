SELECT * FROM _pack_wins WHERE total >= 100
