-- uses: match_features
SELECT match_id,
       CASE WHEN h.date IS NULL THEN 'no_date'
            WHEN h.home_team IS NULL OR h.away_team IS NULL THEN 'no_team'
            WHEN home_roll_xg IS NULL AND away_roll_xg IS NULL THEN 'both_debut'
            WHEN home_roll_xg IS NULL THEN 'home_debut' ELSE 'away_debut' END AS reason,
       shot_rows
FROM match_headers h
JOIN (SELECT match_id, count(*) AS shot_rows FROM shot_log GROUP BY match_id) USING (match_id)
LEFT JOIN match_form USING (match_id)
WHERE match_id NOT IN (SELECT match_id FROM match_features)
