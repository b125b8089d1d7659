"""Crosswake: coin trading signals on Spark, from raw trades to weekly reporting marts."""

__version__ = "0.1.0"
