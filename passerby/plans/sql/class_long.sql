SELECT code, year_month, try_strptime(year_month, '%Y-%m')::DATE AS month_start, hour, radius, movement_modality,
    breakdown, segment_column,
    CASE split_part(segment_column, '_', 3)
        WHEN 'pa' THEN 'A - Employers & managers'
        WHEN 'pb' THEN 'B - Higher professional'
        WHEN 'pc' THEN 'C - Lower professional'
        WHEN 'pd' THEN 'D - Non-manual'
        WHEN 'pe' THEN 'E - Manual skilled'
        WHEN 'pf' THEN 'F - Semi-skilled'
        WHEN 'pg' THEN 'G - Unskilled'
        WHEN 'ph' THEN 'H - Own account workers'
        WHEN 'pi' THEN 'I - Farmers'
        WHEN 'pj' THEN 'J - Agricultural workers'
        WHEN 'pz' THEN 'Z - Other / unknown'
        WHEN 'mdsot' THEN 'Managers, directors & senior officials'
        WHEN 'pot' THEN 'Professional occupations'
        WHEN 'aptot' THEN 'Associate professional & technical'
        WHEN 'asot' THEN 'Administrative & secretarial'
        WHEN 'stot' THEN 'Skilled trades'
        WHEN 'closot' THEN 'Caring, leisure & other service'
        WHEN 'scsot' THEN 'Sales & customer service'
        WHEN 'ppmot' THEN 'Process, plant & machine operatives'
        WHEN 'eot' THEN 'Elementary occupations'
        WHEN 'nst' THEN 'Not stated'
        WHEN 'afft' THEN 'Agriculture, forestry & fishing'
        WHEN 'bct' THEN 'Building & construction'
        WHEN 'mit' THEN 'Manufacturing'
        WHEN 'ctt' THEN 'Commerce & trade'
        WHEN 'tct' THEN 'Transport & communications'
        WHEN 'pat' THEN 'Public administration'
        WHEN 'pst' THEN 'Professional services'
        WHEN 'otht' THEN 'Other industries'
    END AS segment,
    reach_pct, source_file
FROM class_long
