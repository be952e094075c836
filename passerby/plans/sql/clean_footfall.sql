SELECT code, date, hour, radius, movement_modality, visitation_modality, is_grand_total,
    number_of_users, number_of_signals, dwell_time, reach, extrapolated_number_of_users,
    extrapolated_number_of_signals, extrapolated_users_2, extrapolated_signals_2, number_of_eye_contacts,
    number_of_eye_contacts_weighted, extrapolated_number_of_eye_contacts,
    extrapolated_number_of_eye_contacts_weighted, extrapolated_number_of_eye_contacts_weighted_2, source_file
FROM footfall
