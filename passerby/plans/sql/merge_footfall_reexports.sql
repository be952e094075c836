WITH corrections AS (
    SELECT code, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date, source_file,
        if(upper(movement_modality) = 'ALL' AND upper(visitation_modality) = 'ALL' AND hour = 25,
            extrapolated_users_2, NULL) AS day_population
    FROM loaded_footfall JOIN deliveries USING (source_file)
    WHERE code IS NOT NULL AND date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY code, date ORDER BY received_at DESC, source_file DESC) = 1
)
SELECT code, date, source_file, count(*) AS row_count, sum(day_population) AS population
FROM (
    SELECT * FROM corrections
    UNION ALL
    SELECT code, date, source_file, if(is_grand_total = 1 AND hour = 25, population, NULL)
    FROM footfall ANTI JOIN corrections USING (code, date)
)
GROUP BY ALL
