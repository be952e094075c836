SELECT year_month, axis, count(*) AS cells, count(*) FILTER (segment_users > total_users) AS overlapping_cells,
    (2000 * overlapping_cells + cells) // (2 * cells) / 10 AS overlap_pct
FROM cell_totals
WHERE hour <> 25 AND total_users IS NOT NULL AND segment_users IS NOT NULL
GROUP BY year_month, axis
