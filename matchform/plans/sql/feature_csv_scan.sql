WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM processed_matches) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    WHERE cell NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
), layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE SELECT * FROM processed_matches)
)
SELECT column_name, column_no,
       count(cell) = count(try_cast(cell AS DOUBLE)) AND column_name NOT IN ('match_id', 'outcome') AS is_feature,
       count(cell) AS present_values,
       (SELECT count(*) FROM processed_matches) - count(cell) AS missing_values,
       count(DISTINCT cell) AS distinct_values
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no
