WITH extra_names AS (
    SELECT * FROM (SELECT feed, source_file, unnest(list_distinct(names)) AS name FROM picked_files)
    ANTI JOIN standard_names USING (feed, name)
)
SELECT feed, source_file,
    (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM missing_names m WHERE m.source_file = p.source_file)
        AS missing,
    (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM extra_names e WHERE e.source_file = p.source_file)
        AS extra,
    (
        SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM extra_names e
        WHERE e.source_file = p.source_file AND name GLOB 'T1_1AGE*[MF]_REACH'
    ) AS unknown_age,
    len([name FOR name IN list_distinct(names) IF regexp_matches(name, '^(T1_|T9_|T13_|T14_)')])::INT AS reach_columns
FROM picked_files p
