-- uses: match_table
SELECT *,
       avg(shots) OVER earlier AS roll_shots,
       avg(goals) OVER earlier AS roll_goals,
       avg(xg) OVER earlier AS roll_xg
FROM (
    SELECT player_id, match_id, m.date, count(result) AS shots, count(*) FILTER (result = 'Goal') AS goals,
           coalesce(sum(xg) FILTER (NOT isnan(xg)), 0) AS xg
    FROM shot_log JOIN match_table m USING (match_id)
    WHERE player_id IS NOT NULL
    GROUP BY player_id, match_id, m.date
)
WINDOW earlier AS (PARTITION BY player_id ORDER BY date, match_id ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
