SELECT rule_name, bad_rows, total_rows
FROM (
    SELECT count(*) AS total_rows,
           count(*) FILTER (match_id IS NULL) AS null_match_id,
           count(*) FILTER (date IS NULL) AS null_date,
           count(*) FILTER (home_team IS NULL OR away_team IS NULL) AS null_team,
           count(*) FILTER (home_goals IS NULL OR away_goals IS NULL) AS null_goals,
           count(*) FILTER (h_a IS NULL) AS null_side,
           count(*) FILTER (h_a NOT IN ('h', 'a')) AS unknown_side,
           count(*) FILTER (result IS NULL) AS null_result,
           count(*) FILTER (result NOT IN ('Goal', 'SavedShot', 'ShotOnPost', 'Blocked', 'Missed')) AS unknown_result,
           count(*) FILTER (xg IS NULL OR isnan(xg)) AS missing_xg,
           count(*) FILTER (NOT isnan(xg) AND (xg < 0 OR xg > 1)) AS xg_out_of_range,
           count(*) FILTER (home_team = away_team) AS same_team,
           count(*) - count(DISTINCT shot_id) AS repeated_shot_id
    FROM shot_log
) UNPIVOT (bad_rows FOR rule_name IN (COLUMNS(* EXCLUDE (total_rows))))
