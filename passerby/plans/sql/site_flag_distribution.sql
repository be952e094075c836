SELECT flag, count(*) FILTER (value = 1) AS ones, count(*) FILTER (value = 0) AS zeros,
    count(site_id) FILTER (value IS NULL) AS "unknown"
FROM unnest(['is_active', 'programmatic', 'on_trade', 'alcohol_approved', 'brand_approved']) flags(flag)
LEFT JOIN (
    FROM sites
    UNPIVOT INCLUDE NULLS (value FOR flag IN (is_active, programmatic, on_trade, alcohol_approved, brand_approved))
) USING (flag)
GROUP BY flag
