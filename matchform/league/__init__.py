"""Team and competition analytics: standings, ratings and expected points."""
