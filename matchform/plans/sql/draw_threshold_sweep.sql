-- uses: judged_forecasts
SELECT model_name, threshold_percent,
       count(*) FILTER (called = 'draw') AS draws_called,
       coalesce(avg((outcome = 'draw')::INT) FILTER (called = 'draw'), 0) AS draw_precision,
       coalesce(avg((called = 'draw')::INT) FILTER (outcome = 'draw'), 0) AS draw_recall,
       coalesce(2 * draw_precision * draw_recall / nullif(draw_precision + draw_recall, 0), 0) AS draw_f1,
       avg((called = outcome)::INT) AS accuracy
FROM (
    SELECT *,
           CASE WHEN prob_draw >= threshold_percent::DOUBLE / 100 THEN 'draw'
                WHEN prob_home > prob_away THEN 'home' ELSE 'away' END AS called
    FROM (SELECT *, unnest(range(101))::INT AS threshold_percent FROM judged_forecasts)
)
GROUP BY model_name, threshold_percent
