SELECT * FROM processed_matches WHERE outcome IN ('away', 'draw', 'home')
