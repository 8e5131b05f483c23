-- uses: usable_forecasts
SELECT model_name, unnest(['prob_away', 'prob_draw', 'prob_home']) AS column_name,
       unnest([prob_away, prob_draw, prob_home]) AS probability
FROM usable_forecasts
