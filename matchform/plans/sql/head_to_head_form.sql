-- uses: team_timeline
SELECT t.match_id, t.team AS home_team, t.opponent AS away_team,
       count(*) OVER earlier AS meetings,
       avg(t.points) OVER earlier AS h2h_points,
       avg(t.xg) OVER earlier AS h2h_xg_for,
       avg(o.xg) OVER earlier AS h2h_xg_against,
       max(t.date) OVER earlier AS last_meeting
FROM team_timeline t JOIN team_timeline o ON o.match_id = t.match_id AND o.is_home <> t.is_home
WHERE t.team <> t.opponent
WINDOW earlier AS (PARTITION BY t.team, t.opponent ORDER BY t.date, t.match_id
                   ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
QUALIFY t.is_home
