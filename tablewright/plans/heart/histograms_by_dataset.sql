WITH cells AS (
    SELECT
        name AS column_name,
        CASE heart_attack_risk WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' ELSE 'unlabelled' END AS dataset,
        min(value) OVER (PARTITION BY name) AS least_value,
        max(value) OVER (PARTITION BY name) - least_value AS span,
        if(span = 0, 1, least(20, floor(20 * (value - least_value) / span + 1e-9) + 1)) AS own_bin
    FROM (UNPIVOT patients ON age, cholesterol, heart_rate, systolic_blood_pressure)
    WHERE NOT isnan(value)
)
SELECT
    column_name,
    dataset,
    number::int AS bin,
    least_value + (number - 1) * span / 20 AS low,
    least_value + number * span / 20 AS high,
    count(*) FILTER (own_bin = number) AS n,
    n / count(*) AS share
FROM (SELECT *, unnest(range(1, 21)) AS number FROM cells)
GROUP BY column_name, dataset, number, least_value, span
