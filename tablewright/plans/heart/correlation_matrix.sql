WITH cells AS (
    SELECT row_no, name, if(isnan(value), NULL, value) AS x
    FROM patients UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (row_no, upload_file, id, gender, heart_attack_risk)))
    )
)
SELECT
    a.name AS feature_a,
    b.name AS feature_b,
    count(a.x + b.x) AS n,
    nullif(corr(a.x, b.x), 'nan') AS r,
    coalesce(abs(r) > 0.9, false) AS strong
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY a.name, b.name
