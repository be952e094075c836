SELECT * EXCLUDE (year_month) FROM cell_totals WHERE segment_users > total_users
