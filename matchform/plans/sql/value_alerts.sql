-- uses: usable_forecasts, valid_quotes
SELECT * FROM (
    SELECT forecast_id, quote_id, unnest(['away', 'draw', 'home']) AS label, model_name, match_id, bookmaker,
           unnest([prob_away * odds_away, prob_draw * odds_draw, prob_home * odds_home]) AS expected_return
    FROM usable_forecasts JOIN valid_quotes USING (match_id)
    WHERE quoted_at BETWEEN scored_at AND scored_at + INTERVAL 6 HOUR
)
WHERE expected_return > 1.05::DOUBLE
