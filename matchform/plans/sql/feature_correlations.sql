-- uses: feature_matrix
WITH cells AS (
    SELECT * FROM feature_matrix UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE (match_id, outcome))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS matches,
       nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.match_id = b.match_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
