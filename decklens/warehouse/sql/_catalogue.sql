-- Each card of the mapping files with its last pack and its rarity.
WITH entries AS (
    SELECT file_name, entry.key, min(entry.id) AS place, last(entry.value ORDER BY entry.id) AS value
    FROM mapping_files, json_each(json_text) AS entry
    GROUP BY ALL
),
packs AS (
    SELECT card, arg_max(key, place) AS pack
    FROM (SELECT *, unnest(value ->> '$[*]') AS card FROM entries WHERE file_name = 'packCards.json')
    WHERE card IS NOT NULL
    GROUP BY card
),
rarities AS (SELECT key AS card, value ->> '$' AS rarity FROM entries WHERE file_name = 'rarities.json')
SELECT card, pack, rarity FROM packs FULL JOIN rarities USING (card)
