-- uses: judged_forecasts
SELECT model_name, count(*) AS forecasts, avg(is_right::INT) AS accuracy, avg(loss) AS log_loss
FROM judged_forecasts
GROUP BY model_name
