-- uses: team_timeline
SELECT t.match_id, is_home, team, goals_for, count(shot_id) AS goal_rows, count(DISTINCT shot_id) AS goal_shots,
       CASE WHEN goal_shots = goals_for THEN 'repeated_shots'
            WHEN goal_shots < goals_for THEN 'goals_without_shot' ELSE 'shots_without_goal' END AS cause
FROM team_timeline t
LEFT JOIN shot_log s ON s.match_id = t.match_id AND s.h_a = if(is_home, 'h', 'a') AND s.result = 'Goal'
GROUP BY t.match_id, is_home, team, goals_for
HAVING count(shot_id) <> goals_for
