-- uses: usable_forecasts
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY confidence, match_id))::INT AS place,
       match_id, forecast_id, date, home_team, away_team, confidence,
       coalesce(list_sum([-p * ln(p) FOR p IN [prob_away, prob_draw, prob_home] IF p > 0]), 0) AS entropy
FROM (
    SELECT * FROM usable_forecasts JOIN processed_matches USING (match_id)
    QUALIFY row_number() OVER (PARTITION BY model_name, match_id ORDER BY scored_at DESC, forecast_id DESC) = 1
)
QUALIFY place <= 100
