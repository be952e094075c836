WITH contributions AS (
    SELECT selection_id, hour, gender, age_bracket, people,
        coalesce(len(age_brackets), 0) = 0 OR list_contains(age_brackets, age_bracket) AS of_chosen_age
    FROM selection_sites JOIN age_footfall USING (code)
    WHERE (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
        AND (coalesce(len(genders), 0) = 0 OR list_contains(genders, gender))
)
SELECT *, male / nullif(population, 0) AS male_share, female / nullif(population, 0) AS female_share
FROM (
    SELECT selection_id, hour, sum(population) AS population FROM selection_sites JOIN hour_rows USING (code)
    WHERE (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
        AND (hours IS NULL OR list_contains(hours, hour))
    GROUP BY ALL
)
LEFT JOIN (
    SELECT selection_id, hour,
        sum(people) FILTER (gender = 'M' AND of_chosen_age) AS male,
        sum(people) FILTER (gender = 'F' AND of_chosen_age) AS female,
        sum(people) FILTER (age_bracket = 'Under 18') AS age_under_18,
        sum(people) FILTER (age_bracket = '18-24') AS age_18_24,
        sum(people) FILTER (age_bracket = '25-34') AS age_25_34,
        sum(people) FILTER (age_bracket = '35-44') AS age_35_44,
        sum(people) FILTER (age_bracket = '45-54') AS age_45_54,
        sum(people) FILTER (age_bracket = '55-64') AS age_55_64,
        sum(people) FILTER (age_bracket = '65+') AS age_65_plus
    FROM contributions
    GROUP BY selection_id, hour
) USING (selection_id, hour)
