SELECT year_month, metric, inflation FROM monthly_inflation WHERE NOT contains(metric, 'signals')
