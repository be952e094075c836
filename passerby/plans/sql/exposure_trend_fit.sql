SELECT count(*) AS points,
    CASE WHEN count(DISTINCT pas) > 1 THEN covar_pop(ots, pas) / var_pop(pas) END AS slope,
    avg(ots) - slope * avg(pas) AS intercept,
    CASE WHEN count(DISTINCT pas) > 1 AND count(DISTINCT ots) > 1 THEN corr(ots, pas) ** 2 END AS r_squared
FROM scatter_points
