-- What each saved selection and each campaign covers. A null list of hours passes every hour.
selection_filters AS (
    SELECT * REPLACE (CASE WHEN len(hours) > 0 THEN [h FOR h IN hours IF h BETWEEN 0 AND 23] END AS hours),
        coalesce(len(site_ids), 0) + coalesce(len(networks), 0) + coalesce(len(cities), 0) = 0 AS any_code
    FROM selections
),
selection_sites AS (
    SELECT s.*, site_id AS code
    FROM selection_filters s JOIN sites
        ON (coalesce(len(site_ids), 0) = 0 OR list_contains(site_ids, site_id))
        AND (coalesce(len(networks), 0) = 0 OR list_contains(networks, network))
        AND (coalesce(len(cities), 0) = 0 OR list_contains(cities, city_geo))
),
bookings AS (
    SELECT *, code IN (SELECT site_id FROM sites) AS is_site
    FROM (
        SELECT campaign_id, unnest(list_distinct(site_ids)) AS code, date_from, date_to,
            CASE WHEN len(hours) > 0 THEN [h FOR h IN hours IF h BETWEEN 0 AND 23] END AS hours
        FROM campaigns
    )
),
delivered_rows AS (
    SELECT campaign_id, f.* FROM bookings JOIN total_rows f USING (code)
    WHERE is_site AND (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)
        AND list_contains(coalesce(hours, [25]), hour)
)
