SELECT code, avg(if(hour <> 25, dwell_time, NULL)) / nullif(avg(if(hour = 25, dwell_time, NULL)), 0) AS dwell_time,
    sum(if(hour <> 25, COLUMNS('^(number_of|extrapolated)_.*'), NULL))
        / nullif(sum(if(hour = 25, COLUMNS('^(number_of|extrapolated)_.*'), NULL)), 0) AS "\0"
FROM (
    SELECT code, hour, dwell_time, extrapolated_number_of_signals, extrapolated_signals_2, number_of_eye_contacts,
        number_of_eye_contacts_weighted, extrapolated_number_of_eye_contacts_weighted,
        extrapolated_number_of_eye_contacts_weighted_2, number_of_signals, number_of_users,
        extrapolated_number_of_users, extrapolated_users_2, extrapolated_number_of_eye_contacts
    FROM total_rows
    WHERE known_site
)
GROUP BY code
