WITH left_side AS (
    SELECT *, (SELECT count(*) FROM sheet_ids r WHERE r.sheet = l.source AND r.site_id = l.site_id) AS partners
    FROM (SELECT 'site_geo' AS source, site_id FROM list_rows UNION ALL SELECT 'site_labels', site_id FROM sites) l
)
SELECT s.source, count(partners) AS left_rows,
    count(*) FILTER (partners > 0) AS matched,
    count(*) FILTER (partners = 0) AS unmatched,
    round(100 * count(*) FILTER (partners > 0) / nullif(count(partners), 0), 1) AS match_pct,
    count(partners) FILTER (site_id IS NULL) AS invalid_left,
    (SELECT count(*) FROM sheet_ids r WHERE r.sheet = s.source AND r.site_id IS NULL) AS invalid_right,
    coalesce(sum(partners - 1) FILTER (partners > 0), 0)::BIGINT AS row_growth
FROM (VALUES ('site_geo'), ('site_labels')) s(source) LEFT JOIN left_side USING (source)
GROUP BY s.source
