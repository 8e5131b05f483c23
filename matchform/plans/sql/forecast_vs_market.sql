-- uses: priced_forecasts
SELECT model_name, coalesce(season, 'unknown') AS season, count(*) AS matches,
       avg(loss) AS model_log_loss,
       avg(-ln(least(greatest(away * market_away + draw * market_draw + home * market_home, pow(2, -52)),
                     1 - pow(2, -52)))) AS market_log_loss,
       avg((prob_away - away) ^ 2 + (prob_draw - draw) ^ 2 + (prob_home - home) ^ 2) AS model_brier,
       avg((market_away - away) ^ 2 + (market_draw - draw) ^ 2 + (market_home - home) ^ 2) AS market_brier
FROM (
    SELECT *, (outcome = 'away')::INT AS away, (outcome = 'draw')::INT AS draw, (outcome = 'home')::INT AS home
    FROM priced_forecasts
)
GROUP BY 1, 2
