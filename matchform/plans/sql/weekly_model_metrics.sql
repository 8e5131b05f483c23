-- uses: judged_forecasts
SELECT f.model_name, date_trunc('week', f.scored_at)::DATE AS week_start, count(*) AS forecasts,
       count(loss) AS judged, avg(is_right::INT) AS accuracy, avg(loss) AS log_loss
FROM match_forecasts f LEFT JOIN judged_forecasts USING (forecast_id)
GROUP BY 1, 2
