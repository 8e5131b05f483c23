"""Football form features, outcome models and forecast evaluation on Apache Spark."""

__version__ = "0.1.0"
