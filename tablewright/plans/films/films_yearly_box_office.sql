SELECT
    year,
    count(*) AS films,
    count(*) - count(takings) AS not_shown,
    not_shown / count(*) AS not_shown_share,
    coalesce(sum(takings), 0) AS total,
    avg(takings) AS mean,
    median(takings) AS median,
    min(takings) AS min,
    max(takings) AS max
FROM (SELECT year(show_start_date)::int AS year, if(isnan(box_office), NULL, box_office) AS takings FROM films)
GROUP BY year
