-- uses: match_features, features_by_year
SELECT * FROM match_features
JOIN (SELECT match_id, min(up_to)::INT AS first_load FROM features_by_year GROUP BY match_id) USING (match_id)
