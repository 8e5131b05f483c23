-- uses: label_probabilities
SELECT model_name, label,
       count(*) FILTER (outcome = label) AS positives,
       count(*) FILTER (outcome <> label) AS negatives,
       (sum(mid_rank) FILTER (outcome = label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *,
           rank() OVER (PARTITION BY model_name, label ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_name, label, probability) - 1) / 2 AS mid_rank
    FROM label_probabilities
)
GROUP BY model_name, label
