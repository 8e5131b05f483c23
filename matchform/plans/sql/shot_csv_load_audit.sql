-- uses: judged_csv_lines
SELECT file_id, missing_columns,
       count(*) - 1 AS data_lines,
       count(*) FILTER (verdict = 'empty') AS empty_lines,
       count(*) FILTER (verdict = 'unusable_file') AS unusable_file_lines,
       count(*) FILTER (verdict = 'malformed') AS malformed_lines,
       count(*) FILTER (verdict = 'bad_value') AS bad_value_lines,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines
FROM judged_csv_lines
GROUP BY file_id, missing_columns
