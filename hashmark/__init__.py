"""Features, ratings and forecasts for gridiron football leagues, on Apache Spark."""

__version__ = "0.1.0"
