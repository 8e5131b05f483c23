-- uses: match_form
SELECT f.* EXCLUDE (home_rest_days, home_roll_shots, home_roll_sot, away_rest_days, away_roll_shots, away_roll_sot),
       CASE WHEN home_goals > away_goals THEN 'home'
            WHEN home_goals = away_goals THEN 'draw' ELSE 'away' END AS outcome,
       (home_rest_days - away_rest_days)::DOUBLE AS rest_days_diff,
       (isodow(f.date) - 1)::INT AS day_code,
       hour(f.date)::INT AS hour
FROM match_form f JOIN match_table m ON m.match_id = f.match_id
WHERE home_roll_xg IS NOT NULL AND away_roll_xg IS NOT NULL
