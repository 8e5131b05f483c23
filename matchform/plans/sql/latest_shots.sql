SELECT shot_id, match_id, h_a, result, xg, received_at,
       min(received_at) OVER (PARTITION BY shot_id) AS first_received_at
FROM (SELECT * REPLACE (if(isnan(xg), NULL, xg) AS xg) FROM shot_log)
QUALIFY row_number() OVER (
    PARTITION BY shot_id
    ORDER BY received_at DESC, match_id DESC NULLS LAST, h_a DESC NULLS LAST, result DESC NULLS LAST, xg DESC NULLS LAST
) = 1
