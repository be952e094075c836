WITH worst_days AS (
    SELECT code, date
    FROM (
        SELECT year_month, code, date,
            sum(number_of_users) FILTER (hour <> 25) - sum(number_of_users) FILTER (hour = 25) AS excess
        FROM total_rows
        WHERE code IS NOT NULL AND date IS NOT NULL
        GROUP BY year_month, code, date
    )
    WHERE excess IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY excess DESC, code, date) = 1
)
SELECT code, date, hour, radius, movement_modality, visitation_modality, number_of_users,
    round(pas)::BIGINT AS pas_estimate, round(population)::BIGINT AS population_estimate
FROM footfall SEMI JOIN worst_days USING (code, date)
