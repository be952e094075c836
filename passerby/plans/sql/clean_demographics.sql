SELECT d.code, d.year_month, d.hour, d.radius, d.movement_modality,
    if(isnan(COLUMNS('^(t1_1age[^t]+[mf]|t(9|13|14)_.*)_reach$')), NULL,
        COLUMNS('^(t1_1age[^t]+[mf]|t(9|13|14)_.*)_reach$')) AS "\0", d.source_file
FROM demographics d JOIN demographics_raw USING (row_no)
