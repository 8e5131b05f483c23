-- uses: judged_forecasts
SELECT model_name, count(*) AS forecasts, avg(is_right::INT) AS accuracy, avg(loss) AS log_loss,
       first(outcome ORDER BY outcome_share DESC, outcome) AS majority_class,
       max(outcome_share) AS majority_accuracy,
       avg((outcome = form_call)::INT) AS form_accuracy,
       avg(-ln(outcome_share)) AS share_log_loss
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY model_name, outcome) / count(*) OVER (PARTITION BY model_name) AS outcome_share,
           CASE WHEN if(NOT isnan(away_roll_points), away_roll_points, 0)
                   > if(NOT isnan(home_roll_points), home_roll_points, 0) THEN 'away' ELSE 'home' END AS form_call
    FROM judged_forecasts
)
GROUP BY model_name
