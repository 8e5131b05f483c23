-- uses: match_headers
SELECT match_id, column_name, count(DISTINCT given) AS distinct_values,
       count(*) FILTER (given = chosen) AS agreeing_rows,
       count(*) FILTER (given <> chosen) AS differing_rows,
       count(*) FILTER (given IS NULL) AS null_rows
FROM (
    SELECT match_id, unnest(['date', 'home_team', 'away_team', 'home_goals', 'away_goals']) AS column_name,
           unnest([s.date::VARCHAR, s.home_team, s.away_team, s.home_goals::VARCHAR, s.away_goals::VARCHAR]) AS given,
           unnest([h.date::VARCHAR, h.home_team, h.away_team, h.home_goals::VARCHAR, h.away_goals::VARCHAR]) AS chosen
    FROM shot_log s JOIN match_headers h USING (match_id)
)
GROUP BY match_id, column_name
HAVING count(DISTINCT given) > 1
