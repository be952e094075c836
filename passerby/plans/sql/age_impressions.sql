SELECT code, age_bracket, gender, sum(contacts) AS impressions FROM age_footfall WHERE contacts IS NOT NULL GROUP BY ALL
