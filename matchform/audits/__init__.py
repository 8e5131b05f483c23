"""Audits of data quality issues in the shot log and their impact on the features."""
