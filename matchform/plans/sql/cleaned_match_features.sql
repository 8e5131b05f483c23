-- uses: respelled_match_table as match_table, match_features
SELECT * FROM match_features
