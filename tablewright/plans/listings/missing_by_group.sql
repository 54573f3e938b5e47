SELECT
    locality_name,
    count(*) AS n_rows,
    sum(6 - known)::bigint AS missing,
    sum(known)::bigint AS filled,
    count(*) FILTER (known = 0) AS all_missing
FROM (
    SELECT locality_name, len(list_filter(
        [airports_nearest, citycenters_nearest, parks_nearest, ponds_nearest, parks_around3000, ponds_around3000],
        lambda cell: NOT isnan(cell)
    )) AS known
    FROM listings WHERE locality_name IS NOT NULL
)
GROUP BY locality_name HAVING missing > 0
