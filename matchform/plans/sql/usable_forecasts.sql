SELECT *,
       greatest(prob_away, prob_draw, prob_home) AS confidence,
       CASE confidence WHEN prob_away THEN 'away' WHEN prob_draw THEN 'draw' ELSE 'home' END AS predicted
FROM match_forecasts
WHERE prob_away BETWEEN 0 AND 1 AND prob_draw BETWEEN 0 AND 1 AND prob_home BETWEEN 0 AND 1
  AND NOT isnan(prob_away + prob_draw + prob_home)
