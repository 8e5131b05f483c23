SELECT * FROM (SELECT * REPLACE (if(isnan(xg), NULL, xg) AS xg) FROM main.shot_log)
QUALIFY row_number() OVER (
    PARTITION BY shot_id
    ORDER BY received_at DESC, match_id DESC NULLS LAST, h_a DESC NULLS LAST, result DESC NULLS LAST,
             xg DESC NULLS LAST, date DESC NULLS LAST, home_team DESC NULLS LAST, away_team DESC NULLS LAST,
             home_goals DESC NULLS LAST, away_goals DESC NULLS LAST
) = 1
