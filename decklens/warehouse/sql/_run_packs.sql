-- Each pack of each run, once.
SELECT DISTINCT * FROM _pack_pieces
