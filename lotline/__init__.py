"""Regression analytics for home-price estimates on Apache Spark."""

__version__ = "0.2.1"
