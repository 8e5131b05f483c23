-- uses: usable_forecasts, decided_matches
SELECT *,
       predicted = outcome AS is_right,
       CASE outcome WHEN 'away' THEN prob_away WHEN 'draw' THEN prob_draw ELSE prob_home END AS true_probability,
       -ln(least(greatest(true_probability, pow(2, -52)), 1 - pow(2, -52))) AS loss
FROM usable_forecasts JOIN decided_matches USING (match_id)
