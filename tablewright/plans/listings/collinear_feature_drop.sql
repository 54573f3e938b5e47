WITH cells AS (
    SELECT
        row_no,
        unnest(range(7)) AS place,
        unnest(['total_area', 'living_area', 'kitchen_area', 'rooms', 'floor', 'floors_total', 'log_total_area'])
            AS feature,
        nullif(unnest([
            total_area, living_area, kitchen_area, rooms, floor, floors_total,
            ln(1 + if(total_area >= 0, total_area, NULL))
        ]), 'nan') AS x
    FROM listings
), pairs AS (
    SELECT a.feature, b.feature AS other, b.place, abs(nullif(corr(a.x, b.x), 'nan')) > 0.9 AS strong
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.place <> b.place GROUP BY ALL
), lists AS (
    SELECT feature, coalesce(list(other ORDER BY place) FILTER (strong), []) AS found FROM pairs GROUP BY feature
)
SELECT
    feature,
    coalesce(array_to_string(found, ','), '') AS matches,
    feature IN (SELECT unnest(found[2:]) FROM lists) AS dropped
FROM lists
