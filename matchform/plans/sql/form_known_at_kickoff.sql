-- uses: numbered_timeline
SELECT match_id, is_home, team, count(xg) AS window_matches, count(*) FILTER (is_known) AS known_matches,
       avg(xg) AS roll_xg, avg(xg_in_time) FILTER (is_known) AS known_roll_xg
FROM (
    SELECT t.match_id, t.is_home, t.team, e.xg, count(s.shot_id) > 0 AS is_known,
           coalesce(sum(s.xg) FILTER (s.h_a = if(e.is_home, 'h', 'a') AND NOT isnan(s.xg)), 0) AS xg_in_time
    FROM numbered_timeline t
    LEFT JOIN numbered_timeline e ON e.team = t.team AND e.match_no BETWEEN t.match_no - 25 AND t.match_no - 1
    LEFT JOIN shot_log s ON s.match_id = e.match_id AND s.received_at < t.date
    GROUP BY t.match_id, t.is_home, t.team, e.match_no, e.xg
)
GROUP BY match_id, is_home, team
