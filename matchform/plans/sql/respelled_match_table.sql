-- uses: team_name_variants, cleaned_shot_log as shot_log, match_table as matches_as_spelled
SELECT m.* REPLACE (coalesce(h.main_name, home_team) AS home_team, coalesce(a.main_name, away_team) AS away_team)
FROM matches_as_spelled m
LEFT JOIN team_name_variants h ON h.team = home_team
LEFT JOIN team_name_variants a ON a.team = away_team
