-- uses: numbered_timeline
WITH players AS (
    SELECT t.match_id, t.is_home, max(e.match_no) >= t.match_no - 5 AS is_active,
           sum(s.xg) FILTER (NOT isnan(s.xg)) AS player_xg
    FROM numbered_timeline t
    JOIN numbered_timeline e ON e.team = t.team AND e.match_no BETWEEN t.match_no - 25 AND t.match_no - 1
    JOIN shot_log s ON s.match_id = e.match_id AND s.h_a = CASE WHEN e.is_home THEN 'h' ELSE 'a' END
    WHERE player_id IS NOT NULL
    GROUP BY t.match_id, t.is_home, t.match_no, player_id
)
SELECT match_id, is_home, team,
       count(*) FILTER (is_active) AS active_players,
       count(*) FILTER (NOT is_active) AS absent_players,
       coalesce(sum(player_xg) FILTER (is_active), 0) / nullif(least(match_no - 1, 25), 0) AS active_roll_xg,
       coalesce(sum(player_xg) FILTER (NOT is_active), 0) / nullif(least(match_no - 1, 25), 0) AS absent_roll_xg
FROM numbered_timeline LEFT JOIN players USING (match_id, is_home)
GROUP BY match_id, is_home, team, match_no
