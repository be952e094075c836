SELECT year_month, metric, inflation, usual, if(inflation > usual, 'above', 'below') AS direction
FROM monthly_inflation
JOIN (SELECT metric, avg(inflation) AS usual FROM monthly_inflation GROUP BY metric) USING (metric)
WHERE NOT contains(metric, 'signals') AND abs(inflation - usual) > 0.10 * abs(usual)
