"""A plant inventory ledger on Spark: load it from raw messages, audit it and report on it."""

__version__ = "0.1.0"
