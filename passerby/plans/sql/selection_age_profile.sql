SELECT selection_id, age_bracket, gender, sum(people) AS audience,
    sum(people) / nullif(sum(sum(people)) OVER (PARTITION BY selection_id), 0) AS share
FROM selection_sites JOIN age_footfall USING (code)
WHERE (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
    AND (hours IS NULL OR list_contains(hours, hour)) AND people IS NOT NULL
GROUP BY selection_id, age_bracket, gender, genders, age_brackets
QUALIFY (coalesce(len(genders), 0) = 0 OR list_contains(genders, gender))
    AND (coalesce(len(age_brackets), 0) = 0 OR list_contains(age_brackets, age_bracket))
