SELECT code, year_month, hour, population, count(reach_pct) AS long_rows, sum(reach_pct) AS pct_sum,
    pct_sum / 100 * population AS audience,
    CASE WHEN long_rows = 0 THEN 'no_profile' WHEN long_rows > 14 THEN 'doubled'
        WHEN abs(pct_sum - 100) <= 0.005 THEN 'ok' ELSE 'bad_sum' END AS status
FROM (
    SELECT code, year_month, hour, sum(population) AS population FROM hour_rows
    WHERE known_site AND date IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (FROM age_long WHERE movement_modality = 'All') USING (code, year_month, hour)
GROUP BY code, year_month, hour, population
