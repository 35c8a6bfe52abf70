SELECT play_id, year, month, picked_pack, not_picked_pack FROM _pack_offers
