SELECT c.campaign_id, if(len(any_value(c.hours)) > 0, 'exposures', 'daily') AS basis,
    (SELECT count(*) FROM bookings b WHERE b.campaign_id = c.campaign_id AND is_site) AS booked_sites,
    count(DISTINCT code) AS measured_sites, count(DISTINCT date) AS measured_days,
    sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
FROM campaigns c LEFT JOIN delivered_rows USING (campaign_id)
GROUP BY c.campaign_id
