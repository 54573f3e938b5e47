WITH calls AS (
    SELECT heart_attack_risk = 1 AS ill, systolic_blood_pressure AS score, unnest(range(10, 90))::int AS cut
    FROM patients WHERE heart_attack_risk IS NOT NULL AND NOT isnan(systolic_blood_pressure)
), sweep AS (
    SELECT
        cut AS threshold_percent,
        count(*) FILTER (ill AND score >= cut / 100) AS tp,
        count(*) FILTER (NOT ill AND score >= cut / 100) AS fp,
        count(*) FILTER (ill AND score < cut / 100) AS fn,
        count(*) FILTER (NOT ill AND score < cut / 100) AS tn,
        (tp + tn) / count(*) AS accuracy,
        tp / greatest(tp + fp, 1) AS "precision",
        tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fn + fp, 1) AS f1,
        5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
        (recall + tn / greatest(tn + fp, 1)) / 2 AS balanced_accuracy,
        fn <= 1 AND "precision" >= 0.9 AS eligible
    FROM calls GROUP BY cut
)
SELECT *, threshold_percent = coalesce(
    (SELECT threshold_percent FROM sweep WHERE eligible ORDER BY fp, f2 DESC, threshold_percent LIMIT 1), 50
) AS chosen
FROM sweep
