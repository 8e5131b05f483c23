"""Feature engineering: aggregate shots into matches, team form and model-ready feature rows."""
