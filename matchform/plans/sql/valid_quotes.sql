SELECT DISTINCT * FROM odds_quotes
WHERE odds_away > 1 AND odds_draw > 1 AND odds_home > 1
  AND isfinite(odds_away) AND isfinite(odds_draw) AND isfinite(odds_home)
