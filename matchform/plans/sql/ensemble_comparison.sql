-- uses: judged_forecasts
WITH latest AS (
    SELECT *, (outcome = 'away')::INT AS away, (outcome = 'draw')::INT AS draw
    FROM judged_forecasts WHERE scored_at < date
    QUALIFY row_number() OVER (PARTITION BY model_name, match_id ORDER BY scored_at DESC, forecast_id DESC) = 1
), pooled AS (
    SELECT match_id, avg(prob_away) AS mean_away, avg(prob_draw) AS mean_draw, avg(true_probability) AS mean_true
    FROM latest GROUP BY match_id HAVING count(*) > 1
)
SELECT model_name, count(*) AS matches, avg(loss) AS log_loss,
       avg(-ln(least(greatest(mean_true, pow(2, -52)), 1 - pow(2, -52)))) AS ensemble_log_loss,
       avg(((prob_away - away) ^ 2 + (prob_away + prob_draw - away - draw) ^ 2) / 2) AS ranked_score,
       avg(((mean_away - away) ^ 2 + (mean_away + mean_draw - away - draw) ^ 2) / 2) AS ensemble_ranked_score
FROM latest JOIN pooled USING (match_id)
GROUP BY model_name
