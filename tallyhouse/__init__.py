"""Tallyhouse: a retail sales warehouse and supply-chain analytics on Apache Spark."""

__version__ = "0.1.0"
