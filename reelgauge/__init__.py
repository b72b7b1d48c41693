"""Score short videos with a model and relate the scores to audience engagement, on Spark."""

__version__ = "0.1.0"
