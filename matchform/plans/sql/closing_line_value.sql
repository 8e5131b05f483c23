-- uses: valid_quotes, value_alerts
WITH in_time AS (
    SELECT q.* FROM valid_quotes q JOIN processed_matches m USING (match_id) WHERE quoted_at < m.date
), closing AS (
    SELECT * FROM in_time
    QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT a.* EXCLUDE (expected_return),
       CASE label WHEN 'away' THEN q.odds_away WHEN 'draw' THEN q.odds_draw ELSE q.odds_home END AS alert_odds,
       c.quote_id AS closing_quote_id,
       CASE label WHEN 'away' THEN c.odds_away WHEN 'draw' THEN c.odds_draw ELSE c.odds_home END AS closing_odds,
       alert_odds / closing_odds AS price_ratio,
       ['shortened', 'unchanged', 'drifted'][sign(closing_odds - alert_odds) + 2] AS movement
FROM value_alerts a
JOIN in_time q ON q.quote_id = a.quote_id
JOIN closing c ON c.match_id = a.match_id AND c.bookmaker = a.bookmaker
