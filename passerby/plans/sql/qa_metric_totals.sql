SELECT *, CASE
    WHEN inflation BETWEEN 1.005 AND 1000000 THEN 'high'
    WHEN inflation >= 0.995 AND inflation < 1.005 THEN 'even'
    WHEN inflation >= -1000 AND inflation < 0.995 THEN 'low'
END AS status
FROM monthly_inflation
