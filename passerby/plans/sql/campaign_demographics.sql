SELECT campaign_id, age_bracket, gender, sum(people) AS audience, sum(contacts) AS impressions,
    sum(people) / nullif(sum(sum(people)) OVER (PARTITION BY campaign_id), 0) AS share
FROM bookings JOIN age_footfall USING (code)
WHERE is_site AND (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
    AND (hours IS NULL OR list_contains(hours, hour))
GROUP BY campaign_id, age_bracket, gender
