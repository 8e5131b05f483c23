-- uses: probability_values
WITH ranges AS (
    SELECT model_name, column_name,
           CASE WHEN min(probability) = max(probability) THEN 0.5 ELSE 0 END::DOUBLE AS margin,
           min(probability) - margin AS low, max(probability) + margin AS high
    FROM probability_values GROUP BY model_name, column_name
), bins AS (
    SELECT model_name, column_name, bin_no,
           low + bin_no * ((high - low) / 20) AS bin_low,
           CASE WHEN bin_no = 19 THEN high ELSE low + (bin_no + 1) * ((high - low) / 20) END AS bin_high
    FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM ranges)
)
SELECT model_name, column_name, bin_no, bin_low, bin_high,
       count(*) FILTER (probability >= bin_low AND (probability < bin_high OR bin_no = 19)) AS forecasts
FROM bins JOIN probability_values USING (model_name, column_name)
GROUP BY model_name, column_name, bin_no, bin_low, bin_high
