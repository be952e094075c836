SELECT * FROM loaded_footfall
