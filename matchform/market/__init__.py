"""Bookmaker odds and evaluation of forecasts against the market."""
