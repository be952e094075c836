SELECT year_month, count(DISTINCT code) AS screens,
    count(DISTINCT code) FILTER (is_grand_total = 1 AND hour = 25) AS reporting_screens,
    count(DISTINCT code) FILTER (is_grand_total = 1 AND hour = 25 AND known_site) AS known_reporting_screens
FROM footfall
WHERE date IS NOT NULL
GROUP BY year_month
