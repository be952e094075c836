WITH totals AS (
    SELECT year_month, scenario, sum(population) FILTER (CASE scenario
        WHEN 'A' THEN true
        WHEN 'B' THEN is_grand_total = 1
        WHEN 'C' THEN is_grand_total = 1 AND hour BETWEEN 0 AND 23
        ELSE is_grand_total = 1 AND hour = 25
    END) AS population
    FROM (SELECT *, unnest(['A', 'B', 'C', 'D']) AS scenario FROM footfall WHERE date IS NOT NULL)
    GROUP BY year_month, scenario
)
SELECT t.*, round((t.population / nullif(d.population, 0))::DECIMAL(38, 10), 2)::DOUBLE AS factor,
    if(t.scenario = 'D', 'CORRECT', 'WRONG') AS verdict
FROM totals t JOIN totals d ON d.year_month = t.year_month AND d.scenario = 'D'
