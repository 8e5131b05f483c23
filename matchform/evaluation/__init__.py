"""Evaluation metrics for probabilistic forecasts."""
