WITH split AS (
    SELECT doc_id, list_filter(
        regexp_extract_all(regexp_replace(lower(text), '(http|www)[^\s\v\x85\pZ]+', '', 'g'), '[a-z]{2,}'),
        lambda word: word NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'it', 'that', 'was', 'for')
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, word AS term FROM placed
        UNION ALL
        SELECT doc_id, word || ' ' || lead(word) OVER (PARTITION BY doc_id ORDER BY place) FROM placed
    )
    WHERE term IS NOT NULL GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM documents) AS n FROM counts GROUP BY term
), weighted AS (
    SELECT doc_id, term, tf, df, (1 + ln(tf)) * (ln((1 + n) / (1 + df)) + 1) AS raw
    FROM counts JOIN (
        SELECT * FROM vocabulary JOIN (SELECT term, sum(tf) AS uses FROM counts GROUP BY term) USING (term)
        WHERE df >= 3 AND 10 * df <= 9 * n ORDER BY uses DESC, term LIMIT 100000
    ) USING (term)
)
SELECT doc_id, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM weighted
