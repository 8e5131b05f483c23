WITH cut AS (
    SELECT file_id, line_text,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1 AS has_open_quote,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM shot_csv_lines
), headers AS (
    SELECT file_id, fields AS names,
           ['match_id', 'date', 'home_team', 'away_team', 'home_goals', 'away_goals', 'h_a', 'result', 'xG']
               AS required,
           coalesce(array_to_string(list_sort([n FOR n IN required IF NOT list_contains(fields, n)]), ','), '')
               AS missing_columns
    FROM cut WHERE is_header
), picked AS (
    SELECT *,
           [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN cell END
            FOR cell IN [fields[list_position(names, n)] FOR n IN required]] AS cells
    FROM cut JOIN headers USING (file_id)
)
SELECT file_id, missing_columns, cells,
       CASE WHEN is_header THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN missing_columns <> '' THEN 'unusable_file'
            WHEN has_open_quote OR len(fields) > len(names) THEN 'malformed'
            WHEN NOT regexp_full_match(cells[1], '[+-]?\d+(\.0*)?')
              OR NOT regexp_full_match(cells[5], '[+-]?\d+(\.0*)?')
              OR NOT regexp_full_match(cells[6], '[+-]?\d+(\.0*)?')
              OR cells[2] IS DISTINCT FROM strftime(try_cast(cells[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
              OR NOT (regexp_full_match(cells[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(cells[9] AS DOUBLE))) THEN 'bad_value'
            ELSE 'accepted' END AS verdict
FROM picked
