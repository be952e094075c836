SELECT selection_id, code AS site_id,
    rank() OVER (PARTITION BY selection_id ORDER BY round(sum(people), 2) DESC)::INT AS position,
    sum(people) AS audience
FROM selection_sites JOIN age_footfall USING (code)
WHERE (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
    AND (hours IS NULL OR list_contains(hours, hour))
    AND (coalesce(len(genders), 0) = 0 OR list_contains(genders, gender))
    AND (coalesce(len(age_brackets), 0) = 0 OR list_contains(age_brackets, age_bracket))
    AND people IS NOT NULL
GROUP BY selection_id, code
QUALIFY position <= 20
