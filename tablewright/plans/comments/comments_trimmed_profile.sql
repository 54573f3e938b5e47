WITH measured AS (
    SELECT
        toxic,
        regexp_extract_all(coalesce(text, ''), '[^\s\v\x85\pZ]+') AS pieces,
        len(pieces)::double AS word_count,
        coalesce(list_avg(list_transform(pieces, lambda piece: len(piece))), 0) AS avg_word_len
    FROM documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1)
), short AS (
    SELECT * EXCLUDE (pieces) FROM measured QUALIFY word_count <= quantile_cont(word_count, 0.9) OVER ()
), trimmed AS (
    SELECT * FROM short QUALIFY avg_word_len <= quantile_cont(avg_word_len, 0.9) OVER ()
)
SELECT
    toxic, measure, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM trimmed UNPIVOT (x FOR measure IN (word_count, avg_word_len)) GROUP BY toxic, measure
