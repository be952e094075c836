SELECT campaign_id, code AS site_id, is_site AS known_site, count(DISTINCT date) AS measured_days,
    sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots,
    sum(ots) / nullif(sum(sum(ots)) OVER (PARTITION BY campaign_id), 0) AS ots_share
FROM bookings LEFT JOIN delivered_rows USING (campaign_id, code)
GROUP BY campaign_id, code, is_site
