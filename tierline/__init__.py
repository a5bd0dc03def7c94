"""Metadata-driven, audited loading of tables through bronze, silver and gold layers on Spark."""

__version__ = "0.1.0"
