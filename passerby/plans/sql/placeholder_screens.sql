SELECT source_file, code, count(*) FILTER (placeholder) AS placeholder_rows,
    count(*) FILTER (NOT placeholder) AS measured_rows
FROM footfall_rows
GROUP BY source_file, code
HAVING bool_or(placeholder)
