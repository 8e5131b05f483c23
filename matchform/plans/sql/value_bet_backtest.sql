-- uses: priced_forecasts
WITH offers AS (
    SELECT model_name, date::DATE AS match_day, outcome, unnest(['away', 'draw', 'home']) AS label,
           unnest([prob_away, prob_draw, prob_home]) AS probability, unnest([best_away, best_draw, best_home]) AS price
    FROM priced_forecasts
), days AS (
    SELECT model_name, match_day, count(*) AS bets, count(*) FILTER (label = outcome) AS wins,
           coalesce(sum(price) FILTER (label = outcome), 0) AS payout
    FROM offers WHERE probability * price > 1.05::DOUBLE
    GROUP BY model_name, match_day
)
SELECT *, (sum(bets) OVER so_far)::BIGINT AS total_bets, sum(payout) OVER so_far AS total_payout,
       sum(payout) OVER so_far / sum(bets) OVER so_far AS return_rate
FROM days
WINDOW so_far AS (PARTITION BY model_name ORDER BY match_day)
