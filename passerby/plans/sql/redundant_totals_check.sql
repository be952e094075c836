WITH ages AS (SELECT *, name[8:-8] AS band, name[-7] AS gender FROM percentages WHERE starts_with(name, 't1_1age')),
parts AS (
    SELECT row_no, name, CASE WHEN count(value) = count(*) THEN sum(value) END AS parts_sum
    FROM (
        SELECT row_no, 't1_1age' || band || 't_reach' AS name, value FROM ages WHERE gender <> 't'
        UNION ALL SELECT row_no, 't1_1aget' || gender || '_reach', value FROM ages WHERE gender <> 't' AND band <> 't'
    )
    GROUP BY row_no, name
)
SELECT source_file, name AS total_column, count(value - parts_sum) AS rows_checked,
    count(*) FILTER (abs(value - parts_sum) > 0.005) AS rows_off, round(max(abs(value - parts_sum)), 4) AS max_abs_diff
FROM ages JOIN parts USING (row_no, name) JOIN profile_rows USING (row_no)
GROUP BY source_file, name
