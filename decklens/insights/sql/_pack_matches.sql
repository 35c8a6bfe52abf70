-- Each pack piece paired with every run of the same play id.
SELECT piece.pack, run.ascension_level, run.victory
FROM _pack_pieces AS piece JOIN _runs AS run ON piece.play_id = run.play_id
