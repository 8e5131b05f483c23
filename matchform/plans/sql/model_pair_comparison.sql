-- uses: judged_forecasts
WITH latest AS (
    SELECT * FROM judged_forecasts
    QUALIFY row_number() OVER (PARTITION BY model_name, match_id ORDER BY scored_at DESC, forecast_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS matches,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b
FROM latest a JOIN latest b ON a.match_id = b.match_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
