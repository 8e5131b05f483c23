-- uses: team_timeline
WITH played AS (
    SELECT t.*, competition FROM team_timeline t JOIN match_headers USING (match_id)
    WHERE t.date >= '2024-07-01' AND t.date < '2025-03-01'
), notices AS (
    SELECT * FROM fixture_notices
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY announced_at DESC, notice_id DESC) = 1
), chances AS (
    SELECT *, prob_away + prob_draw + prob_home AS total FROM fixture_forecasts
    WHERE prob_away BETWEEN 0 AND 1 AND prob_draw BETWEEN 0 AND 1 AND prob_home BETWEEN 0 AND 1
      AND total > 0 AND scored_at < '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY scored_at DESC, forecast_id DESC) = 1
), sides AS (
    SELECT competition, team, points, NULL AS expected FROM played
    UNION ALL
    SELECT competition, unnest([home_team, away_team]), NULL,
           unnest([coalesce((3 * win + prob_draw) / total, 4 / 3) FOR win IN [prob_home, prob_away]])
    FROM notices LEFT JOIN chances USING (match_id)
    WHERE date >= '2024-07-01' AND date < '2025-07-01' AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND match_id NOT IN (SELECT match_id FROM played)
)
SELECT competition, team, count(points) AS played, coalesce(sum(points), 0)::BIGINT AS points,
       count(expected) AS remaining, sum(coalesce(sides.points, expected)) AS projected_points
FROM sides
WHERE competition IS NOT NULL
GROUP BY competition, team
