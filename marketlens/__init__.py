"""Marketplace analytics on Spark: staging, a star schema of marts, data-quality
checks, profiles and seller-decline reports over raw marketplace tables."""

__version__ = "0.1.0"
