SELECT * FROM _pack_picks
