-- uses: numbered_timeline
SELECT team, count(*) AS matches, max(date) AS last_date,
       avg(xg) FILTER (recent) AS roll_xg,
       avg(points) FILTER (recent) AS roll_points,
       avg(goals_against) FILTER (recent) AS roll_goals_conceded,
       avg(goals_for) FILTER (recent) AS roll_goals_scored,
       coalesce(avg(points) FILTER (at_venue AND is_home), roll_points) AS home_venue_points,
       coalesce(avg(goals_for) FILTER (at_venue AND is_home), roll_goals_scored) AS home_venue_goals_scored,
       coalesce(avg(goals_against) FILTER (at_venue AND is_home), roll_goals_conceded) AS home_venue_goals_conceded,
       coalesce(avg(points) FILTER (at_venue AND NOT is_home), roll_points) AS away_venue_points,
       coalesce(avg(goals_for) FILTER (at_venue AND NOT is_home), roll_goals_scored) AS away_venue_goals_scored,
       coalesce(avg(goals_against) FILTER (at_venue AND NOT is_home), roll_goals_conceded) AS away_venue_goals_conceded
FROM (
    SELECT *,
           match_no > count(*) OVER (PARTITION BY team) - 25 AS recent,
           venue_no > count(*) OVER (PARTITION BY team, is_home) - 25 AS at_venue
    FROM numbered_timeline
)
GROUP BY team
