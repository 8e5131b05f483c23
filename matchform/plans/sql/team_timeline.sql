-- uses: match_table
SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
FROM (
    SELECT match_id, true AS is_home, date, home_team AS team, away_team AS opponent, shots_h AS shots,
           shot_xg_sum_h AS xg, shots_on_target_h AS sot, home_goals AS goals_for, away_goals AS goals_against
    FROM match_table
    UNION ALL
    SELECT match_id, false, date, away_team, home_team, shots_a,
           shot_xg_sum_a, shots_on_target_a, away_goals, home_goals
    FROM match_table
)
