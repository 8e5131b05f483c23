-- The feature table as it could be built at the end of each year of arrival, and at the end of 2023.
WITH years AS (
    SELECT DISTINCT year(received_at) AS up_to FROM shot_log UNION SELECT 2023
), matches AS (
    SELECT up_to, match_id, min(date) AS kickoff,
           first(home_team ORDER BY date NULLS LAST, home_team) FILTER (home_team IS NOT NULL) AS home,
           first(away_team ORDER BY date NULLS LAST, away_team) FILTER (away_team IS NOT NULL) AS away,
           coalesce(first(home_goals ORDER BY date NULLS LAST, home_goals)
                    FILTER (home_goals IS NOT NULL), 0) AS goals_h,
           coalesce(first(away_goals ORDER BY date NULLS LAST, away_goals)
                    FILTER (away_goals IS NOT NULL), 0) AS goals_a,
           coalesce(sum(xg) FILTER (h_a = 'h' AND NOT isnan(xg)), 0) AS xg_h,
           coalesce(sum(xg) FILTER (h_a = 'a' AND NOT isnan(xg)), 0) AS xg_a
    FROM shot_log JOIN years ON year(received_at) <= up_to
    WHERE match_id IS NOT NULL
    GROUP BY up_to, match_id
), sides AS (
    SELECT up_to, match_id, kickoff, unnest([true, false]) AS is_home, unnest([home, away]) AS team,
           unnest([xg_h, xg_a]) AS xg, unnest([goals_h, goals_a]) AS scored, unnest([goals_a, goals_h]) AS conceded
    FROM matches WHERE kickoff IS NOT NULL AND home IS NOT NULL AND away IS NOT NULL
), form AS (
    SELECT *, (epoch_us(kickoff) - epoch_us(max(kickoff) OVER overall)) // 86400000000 AS rest_days,
           [avg(xg) OVER overall, avg(points) OVER overall, avg(conceded) OVER overall, avg(scored) OVER overall,
            coalesce(avg(points) OVER venue, avg(points) OVER overall),
            coalesce(avg(scored) OVER venue, avg(scored) OVER overall),
            coalesce(avg(conceded) OVER venue, avg(conceded) OVER overall)] AS means
    FROM (SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS points FROM sides)
    WINDOW overall AS (PARTITION BY up_to, team ORDER BY kickoff, is_home DESC, match_id
                       ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING),
           venue AS (PARTITION BY up_to, team, is_home ORDER BY kickoff, match_id
                     ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
)
SELECT up_to, match_id, h.kickoff, h.team AS home_team, a.team AS away_team,
       CASE h.points WHEN 3 THEN 'home' WHEN 1 THEN 'draw' ELSE 'away' END AS outcome,
       h.means || a.means || [h.rest_days - a.rest_days, isodow(h.kickoff) - 1, hour(h.kickoff)]::DOUBLE[] AS features
FROM form h JOIN form a USING (up_to, match_id)
WHERE h.is_home AND NOT a.is_home AND h.rest_days IS NOT NULL AND a.rest_days IS NOT NULL
