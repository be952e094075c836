SELECT selection_id, axis, segment, sum(population) AS population,
    sum(population) / nullif(sum(sum(population)) OVER (PARTITION BY selection_id, axis), 0) AS share
FROM (
    SELECT * FROM selection_filters JOIN segment_rows ON any_code
    UNION ALL BY NAME SELECT * FROM selection_sites JOIN segment_rows USING (code) WHERE NOT any_code
)
WHERE hour <> 25 AND (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
    AND (hours IS NULL OR list_contains(hours, hour))
GROUP BY selection_id, axis, segment
