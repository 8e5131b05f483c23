-- uses: usable_forecasts
SELECT forecast_id, f.model_name, f.match_id, predicted, confidence
FROM match_forecasts f LEFT JOIN usable_forecasts USING (forecast_id)
