-- uses: team_timeline
SELECT match_id, team,
       coalesce((epoch_us(date) - epoch_us(max(date) OVER overall)) // 86400000000, 7) AS rest_days,
       is_home,
       avg(shots) OVER overall AS roll_shots,
       avg(xg) OVER overall AS roll_xg,
       avg(sot) OVER overall AS roll_sot,
       avg(points) OVER overall AS roll_points,
       avg(goals_against) OVER overall AS roll_goals_against,
       avg(goals_for) OVER overall AS roll_goals_for,
       avg(points) OVER venue AS roll_venue_points,
       avg(goals_for) OVER venue AS roll_venue_goals_for,
       avg(goals_against) OVER venue AS roll_venue_goals_against
FROM team_timeline
WINDOW overall AS (PARTITION BY team ORDER BY date, is_home DESC, match_id ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING),
       venue AS (PARTITION BY team, is_home ORDER BY date, match_id ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
