WITH split AS (
    SELECT doc_id, list_filter(
        regexp_extract_all(regexp_replace(lower(text), '(http|www)[^\s\v\x85\pZ]+', '', 'g'), '[a-z]{2,}'),
        lambda word: word NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'it', 'that', 'was', 'for')
    ) AS words
    FROM documents
)
SELECT
    toxic,
    word,
    count(*) AS occurrences,
    row_number() OVER (PARTITION BY toxic ORDER BY count(*) DESC, word)::int AS rank
FROM (SELECT toxic, unnest(words) AS word FROM split JOIN labels USING (doc_id) WHERE toxic IN (0, 1))
GROUP BY toxic, word QUALIFY rank <= 200
