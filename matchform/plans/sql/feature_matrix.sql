-- uses: decided_matches
SELECT match_id, outcome,
       CASE WHEN NOT isnan(COLUMNS('^(.*_roll_.*|.*_venue_.*|rest_days_diff|day_code|hour)$'))
            THEN COLUMNS('^(.*_roll_.*|.*_venue_.*|rest_days_diff|day_code|hour)$') ELSE 0 END::DOUBLE AS '\1'
FROM decided_matches
