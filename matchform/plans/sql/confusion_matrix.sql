-- uses: label_probabilities
SELECT model_name, truth AS outcome, label AS predicted, hits AS forecasts,
       coalesce(hits / nullif(support, 0), 0) AS outcome_share
FROM (
    SELECT model_name, truth, label,
           count(*) FILTER (outcome = truth AND predicted = label) AS hits,
           count(*) FILTER (outcome = truth) AS support
    FROM (SELECT *, unnest(['away', 'draw', 'home']) AS truth FROM label_probabilities)
    GROUP BY model_name, truth, label
)
