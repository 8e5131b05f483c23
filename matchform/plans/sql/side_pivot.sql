-- uses: side_totals
SELECT match_id,
       coalesce(h.shots, 0) AS shots_h, coalesce(a.shots, 0) AS shots_a,
       coalesce(h.shot_xg_sum, 0) AS shot_xg_sum_h, coalesce(a.shot_xg_sum, 0) AS shot_xg_sum_a,
       coalesce(h.shots_on_target, 0) AS shots_on_target_h, coalesce(a.shots_on_target, 0) AS shots_on_target_a
FROM (SELECT * FROM side_totals WHERE h_a = 'h') h
FULL JOIN (SELECT * FROM side_totals WHERE h_a = 'a') a USING (match_id)
