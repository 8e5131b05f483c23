-- uses: judged_forecasts, closing_odds_consensus
SELECT * FROM judged_forecasts JOIN closing_odds_consensus USING (match_id)
WHERE scored_at < date
QUALIFY row_number() OVER (PARTITION BY model_name, match_id ORDER BY scored_at DESC, forecast_id DESC) = 1
