"""Retail lakehouse on Spark: raw exports to typed silver, a gold star model, reports and audits."""

__version__ = "0.1.0"
