-- uses: valid_quotes
SELECT match_id, count(*) AS bookmakers,
       avg(1 / odds_away / overround) AS market_away,
       avg(1 / odds_draw / overround) AS market_draw,
       avg(1 / odds_home / overround) AS market_home,
       avg(overround) AS mean_overround,
       max(odds_away) AS best_away, max(odds_draw) AS best_draw, max(odds_home) AS best_home
FROM (
    SELECT *, 1 / odds_away + 1 / odds_draw + 1 / odds_home AS overround
    FROM valid_quotes JOIN processed_matches USING (match_id)
    WHERE quoted_at < date
    QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker ORDER BY quoted_at DESC, quote_id DESC) = 1
)
GROUP BY match_id
