-- uses: probability_values
SELECT model_name, column_name, count(*) AS forecasts, avg(probability) AS mean, stddev_samp(probability) AS std,
       min(probability) AS min_value, quantile_cont(probability, 0.25) AS q25, quantile_cont(probability, 0.5) AS q50,
       quantile_cont(probability, 0.75) AS q75, max(probability) AS max_value
FROM probability_values
GROUP BY model_name, column_name
