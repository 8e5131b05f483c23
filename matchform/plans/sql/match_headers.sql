SELECT match_id,
       min(date) AS date,
       first(home_team ORDER BY date NULLS LAST, home_team) FILTER (home_team IS NOT NULL) AS home_team,
       first(away_team ORDER BY date NULLS LAST, away_team) FILTER (away_team IS NOT NULL) AS away_team,
       first(home_goals ORDER BY date NULLS LAST, home_goals) FILTER (home_goals IS NOT NULL) AS home_goals,
       first(away_goals ORDER BY date NULLS LAST, away_goals) FILTER (away_goals IS NOT NULL) AS away_goals,
       first(competition ORDER BY date NULLS LAST, competition) FILTER (competition IS NOT NULL) AS competition,
       first(season ORDER BY date NULLS LAST, season) FILTER (season IS NOT NULL) AS season
FROM shot_log
WHERE match_id IS NOT NULL
GROUP BY match_id
