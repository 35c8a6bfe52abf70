-- Each draft's pick, even a missing one, and each pack passed over.
WITH drafts AS (SELECT play_id, year, month, unnest(pack_choices) AS draft FROM _runs)
SELECT play_id, year, month, draft.picked AS picked_pack FROM drafts
UNION ALL BY NAME
SELECT play_id, year, month, unnest(draft.not_picked) AS not_picked_pack FROM drafts
