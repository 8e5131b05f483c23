-- uses: decided_matches
SELECT feature, outcome, count(amount) AS present_values, count(*) - count(amount) AS missing_values,
       avg(amount) AS mean, stddev_samp(amount) AS std,
       min(amount) AS min_value, median(amount) AS median, max(amount) AS max_value
FROM (
    SELECT feature, outcome, if(isnan(cell), NULL, cell) AS amount
    FROM decided_matches
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^(.*_roll_.*|.*_venue_.*|rest_days_diff|day_code|hour)$')))
)
GROUP BY feature, outcome
