SELECT year_month,
    row_number() OVER (PARTITION BY year_month ORDER BY round(ots, 2) DESC NULLS LAST, code)::INT AS position,
    code, population, pas, ots, round((100 * ots / nullif(pas, 0))::DECIMAL(38, 10), 1)::DOUBLE AS ots_pct_of_pas
FROM (
    SELECT year_month, code, sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
    FROM day_rows
    WHERE code IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
