"""Larder: a Spark data warehouse of food mentions in running videos."""

__version__ = "0.1.0"
