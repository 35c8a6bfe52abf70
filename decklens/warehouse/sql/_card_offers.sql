-- Each real pick and each card passed over.
WITH rewards AS (
    SELECT *, (upper(reward.picked) <> 'SKIP' AND reward.picked <> 'Singing Bowl') IS TRUE AS taken
    FROM (
        SELECT file_path, line_no, play_id, year, month, victory,
               generate_subscripts(card_choices, 1) AS choice_no, unnest(card_choices) AS reward
        FROM _runs
    )
)
SELECT * EXCLUDE (reward, sent), regexp_replace(sent, '[+][0-9]+$', '') AS card
FROM (
    SELECT *, reward.picked AS sent, true AS picked FROM rewards WHERE taken
    UNION ALL
    SELECT *, unnest(reward.not_picked), false FROM rewards
)
