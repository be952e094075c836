WITH corrections AS (
    SELECT code, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date, hour,
        extrapolated_users_2 AS population, extrapolated_number_of_users AS pas,
        extrapolated_number_of_eye_contacts AS ots,
        upper(movement_modality) = 'ALL' AND upper(visitation_modality) = 'ALL' AS is_total
    FROM loaded_footfall JOIN deliveries USING (source_file)
    WHERE code IS NOT NULL AND date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY code, date ORDER BY received_at DESC, source_file DESC) = 1
),
site_days AS (
    SELECT DISTINCT code, date, EXISTS (FROM footfall f WHERE f.code = c.code AND f.date = c.date) AS had_rows
    FROM corrections c
),
merged_totals AS (
    SELECT code, date, hour, population, pas, ots FROM corrections WHERE is_total
    UNION ALL
    SELECT code, date, hour, population, pas, ots FROM total_rows ANTI JOIN corrections USING (code, date)
),
touched AS (
    SELECT campaign_id, count(*) FILTER (had_rows) AS replaced_site_days,
        count(*) FILTER (NOT had_rows) AS added_site_days
    FROM bookings JOIN site_days USING (code)
    WHERE is_site AND (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
    GROUP BY campaign_id
),
restated AS (
    SELECT campaign_id, sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
    FROM bookings JOIN merged_totals USING (code)
    WHERE is_site AND (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
        AND list_contains(coalesce(hours, [25]), hour)
    GROUP BY campaign_id
)
SELECT campaign_id, basis, replaced_site_days, added_site_days,
    reported.population AS population_before, restated.population AS population_after,
    reported.pas AS pas_before, restated.pas AS pas_after, reported.ots AS ots_before, restated.ots AS ots_after
FROM touched JOIN ({post_campaign_report}) reported USING (campaign_id) LEFT JOIN restated USING (campaign_id)
