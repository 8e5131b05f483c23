SELECT match_id, outcome, (dense_rank() OVER (ORDER BY outcome) - 1)::INT AS label_index, outcome AS decoded
FROM processed_matches
WHERE outcome IS NOT NULL
