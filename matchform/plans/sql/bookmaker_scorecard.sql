-- uses: valid_quotes, decided_matches
WITH closing AS (
    SELECT *, 1 / odds_away + 1 / odds_draw + 1 / odds_home AS overround,
           CASE outcome WHEN 'away' THEN odds_away WHEN 'draw' THEN odds_draw ELSE odds_home END AS paid
    FROM valid_quotes JOIN decided_matches USING (match_id)
    WHERE quoted_at < date
    QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker ORDER BY quoted_at DESC, quote_id DESC) = 1
), best AS (
    SELECT match_id, max(odds_away) AS away, max(odds_draw) AS draw, max(odds_home) AS home FROM closing GROUP BY 1
)
SELECT bookmaker, count(*) AS matches, avg(overround) - 1 AS mean_margin,
       avg(-ln(least(greatest(1 / paid / overround, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
       avg((odds_away = away)::INT + (odds_draw = draw)::INT + (odds_home = home)::INT) / 3 AS best_price_share
FROM closing JOIN best USING (match_id)
GROUP BY bookmaker
