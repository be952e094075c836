SELECT feed, source_file, row_number() OVER (PARTITION BY feed ORDER BY source_file)::INT AS position FROM picked_files
