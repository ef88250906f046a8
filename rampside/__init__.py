"""Taxi-in analytics on Spark: how long an arrival takes from the runway to its stand."""

__version__ = "0.2.0"
