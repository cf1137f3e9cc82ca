"""Spark ML models of the line-up and their persistence."""
