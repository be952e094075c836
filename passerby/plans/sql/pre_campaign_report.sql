WITH figures AS (
    SELECT selection_id,
        sum(population) FILTER (is_grand_total = 1 AND hour = 25) AS population,
        sum(pas) FILTER (is_grand_total = 1 AND hour = 25) AS pas,
        sum(ots) FILTER (is_grand_total = 1 AND hour = 25) AS ots,
        sum(population) FILTER (is_grand_total = 1 AND hour <> 25) AS hourly_population,
        min(date) AS first_date, max(date) AS last_date
    FROM selection_sites JOIN footfall USING (code)
    WHERE (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
        AND (hours IS NULL OR list_contains(hours, hour))
    GROUP BY selection_id
)
SELECT *, site_count || if(site_count = 1, ' site · ', ' sites · ') || CASE
    WHEN first_date IS NULL THEN 'No period'
    WHEN first_date = last_date THEN strftime(first_date, '%-d %b %Y')
    WHEN year(first_date) = year(last_date) THEN strftime(first_date, '%-d %b – ') || strftime(last_date, '%-d %b %Y')
    ELSE strftime(first_date, '%-d %b %Y – ') || strftime(last_date, '%-d %b %Y')
END AS header
FROM (
    SELECT selection_id, count(code) AS site_count
    FROM selections LEFT JOIN selection_sites USING (selection_id)
    GROUP BY ALL
)
LEFT JOIN figures USING (selection_id)
