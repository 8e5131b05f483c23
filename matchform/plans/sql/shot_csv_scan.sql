-- uses: judged_csv_lines
SELECT file_id, try_cast(cells[1] AS BIGINT) AS match_id, try_cast(cells[2] AS TIMESTAMP) AS date,
       cells[3] AS home_team, cells[4] AS away_team,
       try_cast(cells[5] AS BIGINT) AS home_goals, try_cast(cells[6] AS BIGINT) AS away_goals,
       cells[7] AS h_a, cells[8] AS result, try_cast(cells[9] AS DOUBLE) AS xg
FROM judged_csv_lines
WHERE verdict = 'accepted'
