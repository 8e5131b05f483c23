-- uses: team_timeline
SELECT t.match_id, t.is_home, t.team, t.date,
       count(*) FILTER (e.date >= t.date - INTERVAL 7 DAY) AS matches_7d,
       count(*) FILTER (e.date >= t.date - INTERVAL 14 DAY) AS matches_14d,
       count(e.date) AS matches_30d,
       count(*) FILTER (NOT e.is_home) AS away_matches_30d
FROM team_timeline t
LEFT JOIN team_timeline e ON e.team = t.team AND e.date < t.date AND e.date >= t.date - INTERVAL 30 DAY
GROUP BY t.match_id, t.is_home, t.team, t.date
