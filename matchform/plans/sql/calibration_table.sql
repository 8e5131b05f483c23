-- uses: label_probabilities
SELECT model_name, label, least(floor(probability * 10), 9)::INT AS bin_no, count(*) AS forecasts,
       avg(probability) AS mean_probability, avg((outcome = label)::INT) AS observed_share
FROM label_probabilities
GROUP BY ALL
