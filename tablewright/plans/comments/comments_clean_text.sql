WITH steps AS (
    SELECT
        doc_id,
        lower(coalesce(text, '')) AS lowered,
        regexp_replace(lowered, '(http|www)[^\s\v\x85\pZ]+', '', 'g') AS unlinked,
        regexp_replace(lowered, 'http[^\s\v\x85\pZ]+', '', 'g') AS without_links,
        regexp_replace(without_links, '@[\pL\pN_]+', '', 'g') AS without_mentions,
        regexp_replace(without_mentions, '#[\pL\pN_]+', '', 'g') AS without_tags,
        regexp_replace(without_tags, '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]', '', 'g')
            AS without_emoji
    FROM documents
)
SELECT
    doc_id,
    coalesce(array_to_string(list_filter(regexp_split_to_array(unlinked, '[^a-z]'), lambda w: len(w) > 1), ' '), '')
        AS plain,
    trim(regexp_replace(without_emoji, '[\s\v\x85\pZ]+', ' ', 'g')) AS social
FROM steps
