SELECT year_month, sum(ots) / nullif(sum(pas), 0) AS overall_ratio, count(ratio) AS sites,
    quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.5) AS median, quantile_cont(ratio, 0.75) AS p75
FROM (
    SELECT year_month, code, sum(pas) AS pas, sum(ots) AS ots, sum(ots) / nullif(sum(pas), 0) AS ratio
    FROM day_rows
    WHERE known_site AND date IS NOT NULL
    GROUP BY year_month, code
)
GROUP BY year_month
