-- The id of every sheet row, and the site table built from the first row of each valid id.
sheet_ids AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(raw_id, ' '), '[0-9]{1,18}(\.0+)?')
            THEN try_cast(split_part(trim(raw_id, ' '), '.', 1) AS BIGINT)::VARCHAR
        END AS site_id
    FROM (
        SELECT 'sites_active' AS sheet, row_no, site_id AS raw_id FROM sites_active
        UNION ALL SELECT 'sites_inactive', row_no, site_id FROM sites_inactive
        UNION ALL SELECT 'site_geo', row_no, custom_id FROM site_geo
        UNION ALL SELECT 'site_labels', row_no, display_id FROM site_labels
    )
),
list_rows AS (
    SELECT i.site_id, l.* EXCLUDE (site_id)
    FROM (
        SELECT *, 'sites_active' AS sheet, 1 AS is_active FROM sites_active
        UNION ALL BY NAME SELECT *, 'sites_inactive' AS sheet, 0 AS is_active FROM sites_inactive
    ) l
    JOIN sheet_ids i ON i.sheet = l.sheet AND i.row_no = l.row_no
),
first_geo AS (
    SELECT * FROM site_geo JOIN sheet_ids USING (row_no)
    WHERE sheet = 'site_geo' AND site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY row_no) = 1
),
first_labels AS (
    SELECT * FROM site_labels JOIN sheet_ids USING (row_no)
    WHERE sheet = 'site_labels' AND site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY row_no) = 1
),
first_listed AS (
    SELECT * EXCLUDE (programmatic, on_trade, alcohol_approved, brand_approved),
        CASE lower(regexp_replace(COLUMNS('^(programmatic|on_trade|.*_approved)$'), '^\s+|\s+$', '', 'g'))
            WHEN 'true' THEN 1 WHEN '1' THEN 1 WHEN '1.0' THEN 1
            WHEN 'yes' THEN 1 WHEN 'y' THEN 1 WHEN 'active' THEN 1
            WHEN 'false' THEN 0 WHEN '0' THEN 0 WHEN '0.0' THEN 0
            WHEN 'no' THEN 0 WHEN 'n' THEN 0 WHEN 'inactive' THEN 0
        END AS "\0"
    FROM list_rows
    WHERE site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY is_active DESC, row_no) = 1
),
sites AS (
    SELECT s.site_id, s.new_site_id, g.player_id AS player_id_geo, s.display_name, s.address, s.county, s.postcode,
        g.city AS city_geo, g.postal_code AS postal_code_geo,
        if(isnan(g.latitude), NULL, g.latitude) AS latitude_geo,
        if(isnan(g.longitude), NULL, g.longitude) AS longitude_geo,
        if(isnan(g.azimuth), NULL, g.azimuth) AS azimuth_geo,
        s.network, g.display_type AS display_type_geo, s.display_facing,
        g.orientation AS orientation_geo, g.screen_size AS screen_size_geo, g.resolution AS resolution_geo,
        g.slot_w AS slot_w_geo, g.slot_h AS slot_h_geo, g.viewing_angle_from AS viewing_angle_from_geo,
        g.viewing_angle_to AS viewing_angle_to_geo, g.viewing_radius AS viewing_radius_geo,
        g.asset_name AS asset_name_geo, g.asset_setting AS asset_setting_geo, g.venue_name AS venue_name_geo,
        s.is_active, g.owner AS owner_geo, s.programmatic, s.on_trade, s.restaurant, s.alcohol_approved,
        s.brand_approved, l.sum_campaigns_2025
    FROM first_listed s
    LEFT JOIN first_geo g USING (site_id)
    LEFT JOIN first_labels l USING (site_id)
)
