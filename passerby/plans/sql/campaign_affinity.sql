WITH days AS (
    SELECT year_month, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS date
    FROM (SELECT DISTINCT year_month, try_strptime(year_month, '%Y-%m') AS first_day FROM affinity)
),
months_on_air AS (
    SELECT DISTINCT campaign_id, year_month FROM campaigns
    JOIN days ON (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
)
SELECT campaign_id, brand_affinity_category_name, count(*) AS row_count, avg(brand_affinity_index) AS avg_index
FROM bookings JOIN months_on_air USING (campaign_id) JOIN affinity USING (code, year_month)
WHERE is_site AND is_default = 1 AND brand_affinity_index IS NOT NULL AND brand_affinity_category_name IS NOT NULL
    AND (hours IS NULL OR list_contains(hours, hour))
GROUP BY ALL
