-- uses: team_timeline
SELECT match_id, is_home, window_size, team,
       count(*) OVER overall AS matches_used,
       avg(xg) OVER overall AS roll_xg,
       avg(points) OVER overall AS roll_points,
       avg(points) OVER venue AS roll_venue_points
FROM (SELECT *, unnest([5, 10, 25, 50]) AS window_size FROM team_timeline)
WINDOW overall AS (PARTITION BY window_size, team ORDER BY date, is_home DESC, match_id
                   ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING),
       venue AS (PARTITION BY window_size, team, is_home ORDER BY date, match_id
                 ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING)
