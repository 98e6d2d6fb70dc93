"""Tillhouse: data warehouse and analytics jobs for an online shop, built on Apache Spark."""

__version__ = "0.1.0"
