"""Spark ML models trained on the derived market data."""
