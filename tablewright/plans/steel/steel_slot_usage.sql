WITH records AS (
    SELECT source, amounts, max(len(amounts)) OVER (PARTITION BY source) AS slots
    FROM ladle_log WHERE source IN ('bulk', 'wire')
), cells AS (
    SELECT source, slot::int AS slot, nullif(amounts[slot], 'nan') AS amount
    FROM (SELECT *, unnest(range(1, slots + 1)) AS slot FROM records)
)
SELECT
    source,
    slot,
    count(*) AS n_rows,
    count(amount) AS n_filled,
    count(*) FILTER (amount > 0) AS n_used,
    (n_rows - n_filled) / n_rows AS missing_share,
    5 * n_filled >= 3 * n_rows AS kept,
    sum(if(amount > 0, amount, 0)) AS total_amount,
    median(amount) FILTER (amount > 0) AS median_amount,
    max(amount) FILTER (amount > 0) AS max_amount
FROM cells GROUP BY source, slot
