WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM documents
), labelled AS (
    SELECT doc_id, toxic FROM documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1)
), lexicon AS (
    SELECT word, (SELECT avg(toxic) FROM labelled) - avg(toxic) AS weight
    FROM (SELECT DISTINCT * FROM tokens) JOIN labelled USING (doc_id) GROUP BY word
), sums AS (
    SELECT doc_id, count(word) AS tokens, count(weight) AS matched,
        coalesce(sum(weight) FILTER (weight > 0), 0) AS positive,
        coalesce(sum(weight) FILTER (weight < 0), 0) AS negative
    FROM documents LEFT JOIN tokens USING (doc_id) LEFT JOIN lexicon USING (word) GROUP BY doc_id
)
SELECT *, (positive + negative) / sqrt((positive + negative) ** 2 + 15) AS sentiment FROM sums
