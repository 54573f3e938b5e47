WITH vectors AS (
    SELECT vec_id, label, embedding::double[] AS v FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), nearest AS (
    SELECT a.vec_id, b.vec_id AS other, b.label AS vote, 1 - list_cosine_similarity(a.v, b.v) AS distance
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
    QUALIFY row_number() OVER (PARTITION BY a.vec_id ORDER BY distance, other) <= 15
), weighted AS (
    SELECT *, CASE
        WHEN min(distance) OVER (PARTITION BY vec_id) < 1e-9 THEN (distance < 1e-9)::double ELSE 1 / distance
    END AS weight
    FROM nearest
), votes AS (
    SELECT
        vec_id,
        list(other ORDER BY other) AS neighbours,
        first(vote ORDER BY support DESC, vote) AS predicted,
        max(support) / sum(weight) AS vote_share
    FROM (SELECT *, sum(weight) OVER (PARTITION BY vec_id, vote) AS support FROM weighted)
    GROUP BY vec_id
)
SELECT vec_id, label, coalesce(neighbours, []) AS neighbours, predicted, vote_share
FROM vectors LEFT JOIN votes USING (vec_id)
