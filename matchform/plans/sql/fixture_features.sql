-- uses: numbered_timeline
WITH fixtures AS (
    SELECT * FROM fixture_notices
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY announced_at DESC, notice_id DESC) = 1
), sides AS (
    SELECT f.match_id, f.date, least(f.date, m.date) AS history_end,
           unnest([true, false]) AS is_home, unnest([f.home_team, f.away_team]) AS team
    FROM fixtures f LEFT JOIN match_table m USING (match_id)
    WHERE f.date IS NOT NULL
), history AS (
    SELECT s.match_id, s.is_home, t.xg, t.points, t.goals_for, t.goals_against,
           (epoch_us(s.date) - epoch_us(t.date)) // 86400000000 AS days_ago,
           row_number() OVER (PARTITION BY s.match_id, s.is_home ORDER BY match_no DESC) <= 25 AS recent,
           row_number() OVER (PARTITION BY s.match_id, s.is_home, t.is_home ORDER BY match_no DESC) <= 25
               AND t.is_home = s.is_home AS at_venue
    FROM sides s JOIN numbered_timeline t ON t.team = s.team AND t.date < s.history_end
), form AS (
    SELECT match_id, is_home, min(days_ago) AS rest_days,
           avg(xg) FILTER (recent) AS roll_xg,
           avg(points) FILTER (recent) AS roll_points,
           avg(goals_against) FILTER (recent) AS roll_conceded,
           avg(goals_for) FILTER (recent) AS roll_scored,
           coalesce(avg(points) FILTER (at_venue), roll_points) AS venue_points,
           coalesce(avg(goals_for) FILTER (at_venue), roll_scored) AS venue_scored,
           coalesce(avg(goals_against) FILTER (at_venue), roll_conceded) AS venue_conceded
    FROM history GROUP BY match_id, is_home
)
SELECT f.match_id, f.date, f.home_team, f.away_team,
       h.roll_xg AS home_roll_xg, h.roll_points AS home_roll_points,
       h.roll_conceded AS home_roll_goals_conceded, h.roll_scored AS home_roll_goals_scored,
       h.venue_points AS home_venue_points, h.venue_scored AS home_venue_goals_scored,
       h.venue_conceded AS home_venue_goals_conceded,
       a.roll_xg AS away_roll_xg, a.roll_points AS away_roll_points,
       a.roll_conceded AS away_roll_goals_conceded, a.roll_scored AS away_roll_goals_scored,
       a.venue_points AS away_venue_points, a.venue_scored AS away_venue_goals_scored,
       a.venue_conceded AS away_venue_goals_conceded,
       (h.rest_days - a.rest_days)::DOUBLE AS rest_days_diff,
       (isodow(f.date) - 1)::INT AS day_code, hour(f.date)::INT AS hour
FROM fixtures f
JOIN form h ON h.match_id = f.match_id AND h.is_home
JOIN form a ON a.match_id = f.match_id AND NOT a.is_home
