SELECT selection_id, breakdown, segment_column, 'Audience by ' || lower(breakdown) AS title, sum(people) AS audience,
    sum(people) / nullif(sum(sum(people)) OVER (PARTITION BY selection_id, breakdown), 0) AS share
FROM selection_sites JOIN class_footfall USING (code)
WHERE (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
    AND (hours IS NULL OR list_contains(hours, hour))
GROUP BY selection_id, breakdown, segment_column
