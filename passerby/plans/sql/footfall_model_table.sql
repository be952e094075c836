SELECT code, date, year_month, hour, radius, movement_modality, visitation_modality, is_grand_total,
    population, pas, ots, known_site AS has_valid_site,
    CASE WHEN movement_modality IN ('All', 'Pedestrians') THEN movement_modality ELSE 'Non_Pedestrians' END
        AS movement_group,
    CASE movement_modality WHEN 'Car_City' THEN 'Car (city)' WHEN 'Car_Highway' THEN 'Car (highway)'
        ELSE movement_modality END AS travel_mode,
    ratio_band
FROM banded_footfall
