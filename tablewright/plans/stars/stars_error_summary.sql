WITH errors AS (
    SELECT unnest([coalesce(star_type::VARCHAR, 'unknown'), 'all']) AS star_group, temperature::DOUBLE AS actual,
        5772 * (luminosity / radius ** 2) ** 0.25 AS predicted, abs(actual - predicted) AS absolute_error
    FROM stars
    WHERE temperature IS NOT NULL AND luminosity > 0 AND radius > 0 AND isfinite(luminosity * radius)
)
SELECT star_group, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM errors UNPIVOT (value FOR measure IN (actual, predicted, absolute_error))
GROUP BY ALL
