SELECT received_at::DATE AS received_day, count(match_id) AS landed_rows,
       count(*) - count(match_id) AS quarantined_rows, count(DISTINCT match_id) AS matches
FROM (SELECT DISTINCT shot_id, received_at, match_id FROM shot_log)
GROUP BY 1
