WITH ranked AS (
    SELECT
        name AS score_name,
        heart_attack_risk AS label,
        greatest(0, least(1, value)) AS clipped,
        rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mid,
        avg(heart_attack_risk) OVER (PARTITION BY name ORDER BY value DESC) AS precision_here,
        row_number() OVER (PARTITION BY name ORDER BY value DESC, row_no) AS place
    FROM (UNPIVOT patients ON age, cholesterol, systolic_blood_pressure)
    WHERE heart_attack_risk IS NOT NULL AND NOT isnan(value)
)
SELECT
    score_name,
    count(label) AS n,
    count(*) FILTER (label = 1) AS positives,
    (sum(mid * label) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS roc_auc,
    avg(precision_here) FILTER (label = 1) AS average_precision,
    avg((clipped - label) ** 2) AS brier,
    avg(label) FILTER (place <= 100) AS precision_at_100
FROM (SELECT unnest(['age', 'cholesterol', 'systolic_blood_pressure']) AS score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
