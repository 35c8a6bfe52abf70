SELECT play_id, year, month, pack FROM _pack_pieces
