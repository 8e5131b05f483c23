-- uses: team_form
SELECT m.match_id, m.date, m.home_team, m.away_team,
       h.rest_days AS home_rest_days, h.roll_shots AS home_roll_shots, h.roll_sot AS home_roll_sot,
       h.roll_xg AS home_roll_xg, h.roll_points AS home_roll_points,
       h.roll_goals_against AS home_roll_goals_conceded, h.roll_goals_for AS home_roll_goals_scored,
       coalesce(h.roll_venue_points, h.roll_points) AS home_venue_points,
       coalesce(h.roll_venue_goals_for, h.roll_goals_for) AS home_venue_goals_scored,
       coalesce(h.roll_venue_goals_against, h.roll_goals_against) AS home_venue_goals_conceded,
       a.rest_days AS away_rest_days, a.roll_shots AS away_roll_shots, a.roll_sot AS away_roll_sot,
       a.roll_xg AS away_roll_xg, a.roll_points AS away_roll_points,
       a.roll_goals_against AS away_roll_goals_conceded, a.roll_goals_for AS away_roll_goals_scored,
       coalesce(a.roll_venue_points, a.roll_points) AS away_venue_points,
       coalesce(a.roll_venue_goals_for, a.roll_goals_for) AS away_venue_goals_scored,
       coalesce(a.roll_venue_goals_against, a.roll_goals_against) AS away_venue_goals_conceded
FROM match_table m
JOIN team_form h ON h.match_id = m.match_id AND h.is_home
JOIN team_form a ON a.match_id = m.match_id AND NOT a.is_home
