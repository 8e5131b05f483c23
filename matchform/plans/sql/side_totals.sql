SELECT match_id, h_a,
       count(result) AS shots,
       coalesce(sum(xg) FILTER (NOT isnan(xg)), 0) AS shot_xg_sum,
       count(*) FILTER (result IN ('Goal', 'SavedShot', 'ShotOnPost')) AS shots_on_target
FROM shot_log
WHERE match_id IS NOT NULL AND h_a IS NOT NULL
GROUP BY match_id, h_a
