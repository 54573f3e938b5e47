WITH filled AS (
    SELECT
        row_no,
        heart_attack_risk,
        if(lower(trim(regexp_replace(gender, '[\s\v\x85\pZ]+', ' ', 'g'))) IN ('male', '1.0'), 1e0, 0e0) AS gender_male,
        -- Read as text, because DuckDB may skip isnan on the strength of Parquet statistics that leave out NaN.
        coalesce(nullif(COLUMNS(* EXCLUDE (row_no, upload_file, id, gender, heart_attack_risk))::varchar, 'nan'), '-1')
            ::double
    FROM patients
), derived AS (
    SELECT
        *,
        systolic_blood_pressure - diastolic_blood_pressure AS pulse_pressure,
        coalesce(systolic_blood_pressure / nullif(diastolic_blood_pressure + 1e-6, 0), 0) AS bp_ratio,
        (systolic_blood_pressure + diastolic_blood_pressure) / 2 AS bp_mean,
        coalesce(cholesterol / nullif(triglycerides + 1e-6, 0), 0) AS chol_trig_ratio,
        obesity * exercise_hours_per_week AS obesity_exercise_interaction,
        age * smoking AS age_smoking_interaction,
        coalesce(stress_level / nullif(sedentary_hours_per_day + 1, 0), 0) AS stress_sedentary_ratio
    FROM filled
), cells AS (
    UNPIVOT derived ON COLUMNS(* EXCLUDE (row_no, heart_attack_risk))
), grades AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY value) - 1 AS grade
    FROM (SELECT DISTINCT name, value FROM cells WHERE heart_attack_risk IS NOT NULL)
), scaled AS (
    SELECT
        row_no,
        heart_attack_risk,
        name,
        if(name IN ('diet', 'stress_level', 'physical_activity_days_per_week'), coalesce(grade, 0), value) AS x,
        min(x) FILTER (heart_attack_risk IS NOT NULL) OVER (PARTITION BY name) AS low,
        max(x) FILTER (heart_attack_risk IS NOT NULL) OVER (PARTITION BY name) AS high,
        if(high > low, greatest(0, least(1, (x - low) / (high - low))), 0) AS share
    FROM cells LEFT JOIN grades USING (name, value)
)
SELECT
    row_no,
    max(share) FILTER (name = 'gender_male') AS gender_male,
    max(share) FILTER (name = 'diet') AS diet,
    max(share) FILTER (name = 'age') AS age,
    max(share) FILTER (name = 'cholesterol') AS cholesterol,
    max(share) FILTER (name = 'heart_rate') AS heart_rate,
    max(share) FILTER (name = 'diabetes') AS diabetes,
    max(share) FILTER (name = 'family_history') AS family_history,
    max(share) FILTER (name = 'smoking') AS smoking,
    max(share) FILTER (name = 'obesity') AS obesity,
    max(share) FILTER (name = 'alcohol_consumption') AS alcohol_consumption,
    max(share) FILTER (name = 'exercise_hours_per_week') AS exercise_hours_per_week,
    max(share) FILTER (name = 'previous_heart_problems') AS previous_heart_problems,
    max(share) FILTER (name = 'medication_use') AS medication_use,
    max(share) FILTER (name = 'stress_level') AS stress_level,
    max(share) FILTER (name = 'sedentary_hours_per_day') AS sedentary_hours_per_day,
    max(share) FILTER (name = 'income') AS income,
    max(share) FILTER (name = 'bmi') AS bmi,
    max(share) FILTER (name = 'triglycerides') AS triglycerides,
    max(share) FILTER (name = 'physical_activity_days_per_week') AS physical_activity_days_per_week,
    max(share) FILTER (name = 'sleep_hours_per_day') AS sleep_hours_per_day,
    max(share) FILTER (name = 'blood_sugar') AS blood_sugar,
    max(share) FILTER (name = 'systolic_blood_pressure') AS systolic_blood_pressure,
    max(share) FILTER (name = 'diastolic_blood_pressure') AS diastolic_blood_pressure,
    max(share) FILTER (name = 'pulse_pressure') AS pulse_pressure,
    max(share) FILTER (name = 'bp_ratio') AS bp_ratio,
    max(share) FILTER (name = 'bp_mean') AS bp_mean,
    max(share) FILTER (name = 'chol_trig_ratio') AS chol_trig_ratio,
    max(share) FILTER (name = 'obesity_exercise_interaction') AS obesity_exercise_interaction,
    max(share) FILTER (name = 'age_smoking_interaction') AS age_smoking_interaction,
    max(share) FILTER (name = 'stress_sedentary_ratio') AS stress_sedentary_ratio,
    heart_attack_risk
FROM scaled GROUP BY row_no, heart_attack_risk
