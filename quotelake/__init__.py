"""A multi-tenant store and analytics library for market time series, built on PySpark."""

__version__ = "0.3.0"
