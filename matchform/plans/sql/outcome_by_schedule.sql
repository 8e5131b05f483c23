-- uses: decided_matches
SELECT factor,
       floor(CASE WHEN factor = 'rest_days_diff' THEN least(greatest(amount, -7), 7)
                  ELSE amount END)::INT AS factor_value,
       count(*) AS matches,
       avg((outcome = 'home')::INT) AS home_share,
       avg((outcome = 'draw')::INT) AS draw_share,
       avg((outcome = 'away')::INT) AS away_share
FROM (
    SELECT outcome, unnest(['day_code', 'hour', 'rest_days_diff']) AS factor,
           unnest([day_code, hour, rest_days_diff]) AS amount
    FROM decided_matches
)
WHERE NOT isnan(amount)
GROUP BY ALL
