SELECT source_file, code, count(*) AS zero_rows
FROM affinity_raw ANTI JOIN affinity USING (source_file, code)
WHERE code IS NOT NULL
GROUP BY ALL
