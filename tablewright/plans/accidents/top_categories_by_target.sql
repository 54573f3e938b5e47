WITH counts AS (
    SELECT
        column_name,
        coalesce(cell, 'unknown') AS own,
        count(*) FILTER (at_fault = 0) AS innocent,
        count(*) FILTER (at_fault = 1) AS guilty,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, own) AS place,
        sum(count(*)) OVER (PARTITION BY column_name) AS everyone
    FROM (SELECT * FROM parties JOIN collisions USING (case_id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (county_location, pcf_violation_category, type_of_collision))
    GROUP BY column_name, own
)
SELECT
    column_name,
    if(place <= 10, own, 'other') AS category,
    sum(innocent)::bigint AS not_at_fault,
    sum(guilty)::bigint AS at_fault,
    sum(innocent + guilty) / everyone AS share
FROM counts GROUP BY column_name, category, everyone
