-- uses: match_headers, side_pivot
SELECT match_id, date, home_team, away_team,
       coalesce(home_goals, 0) AS home_goals, coalesce(away_goals, 0) AS away_goals,
       coalesce(shots_h, 0) AS shots_h, coalesce(shots_a, 0) AS shots_a,
       coalesce(shot_xg_sum_h, 0) AS shot_xg_sum_h, coalesce(shot_xg_sum_a, 0) AS shot_xg_sum_a,
       coalesce(shots_on_target_h, 0) AS shots_on_target_h, coalesce(shots_on_target_a, 0) AS shots_on_target_a
FROM match_headers LEFT JOIN side_pivot USING (match_id)
WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
