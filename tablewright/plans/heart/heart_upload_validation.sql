WITH faults AS (
    SELECT row_no, name
    FROM (UNPIVOT patients ON COLUMNS(* EXCLUDE (row_no, upload_file, id, gender, heart_attack_risk)))
    WHERE NOT isnan(value) AND value NOT BETWEEN 0 AND if(name = 'diet', 15, 1)
    UNION ALL SELECT row_no, 'id' FROM patients WHERE id IS NULL OR id < 0
    UNION ALL SELECT row_no, 'gender' FROM patients WHERE gender NOT IN ('Male', 'Female', '0.0', '1.0')
)
SELECT
    row_no,
    upload_file,
    coalesce(string_agg(name, ',' ORDER BY name), '') AS reasons,
    count(name) = 0 AS row_valid,
    sum(count(name)) OVER (PARTITION BY upload_file) = 0 AS file_accepted
FROM patients LEFT JOIN faults USING (row_no) GROUP BY row_no, upload_file
