SELECT campaign_id, breakdown, segment_column, sum(people) AS audience,
    sum(people) / nullif(sum(sum(people)) OVER (PARTITION BY campaign_id, breakdown), 0) AS share
FROM bookings JOIN class_footfall USING (code)
WHERE (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
    AND (hours IS NULL OR list_contains(hours, hour))
GROUP BY campaign_id, breakdown, segment_column
