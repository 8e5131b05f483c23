-- uses: csv_shot_log as shot_log, match_features
SELECT * EXCLUDE (match_id, date) FROM match_features
