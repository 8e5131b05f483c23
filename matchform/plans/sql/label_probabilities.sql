-- uses: judged_forecasts
SELECT model_name, outcome, predicted,
       unnest(['away', 'draw', 'home']) AS label, unnest([prob_away, prob_draw, prob_home]) AS probability
FROM judged_forecasts
