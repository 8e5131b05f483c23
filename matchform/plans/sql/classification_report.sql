-- uses: label_probabilities, accuracy_log_loss
WITH per_label AS (
    SELECT model_name, label,
           coalesce(avg((outcome = label)::INT) FILTER (predicted = label), 0) AS precision,
           coalesce(avg((predicted = label)::INT) FILTER (outcome = label), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (outcome = label) AS support
    FROM label_probabilities
    WHERE label IN (outcome, predicted)
    GROUP BY model_name, label
), report AS (
    SELECT * FROM per_label
    UNION ALL
    SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM per_label GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM per_label GROUP BY model_name
)
SELECT report.*, accuracy FROM report JOIN accuracy_log_loss USING (model_name)
