WITH lexicon (token, weight) AS (
    VALUES ('best', 3), ('good', 2), ('thanks', 2), ('stupid', -2), ('idiot', -2), ('worthless', -2),
        ('pathetic', -3), ('disgusting', -3)
), tones AS (
    SELECT doc_id, sum(weight) AS s
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS token FROM documents)
    JOIN lexicon USING (token) GROUP BY doc_id
)
SELECT
    doc_id,
    len(pieces) AS word_count,
    coalesce(list_avg(list_transform(pieces, lambda piece: len(piece))), 0) AS avg_word_len,
    coalesce(s / sqrt(s * s + 15), 0) AS sentiment
FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\s\v\x85\pZ]+') AS pieces FROM documents)
LEFT JOIN tones USING (doc_id)
