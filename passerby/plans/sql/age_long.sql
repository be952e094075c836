SELECT * FROM age_long
