-- uses: judged_forecasts
SELECT forecast_id, model_name, match_id, date, home_team, away_team, predicted, outcome,
       confidence, true_probability, loss
FROM judged_forecasts
WHERE confidence > 0.7 AND NOT is_right
