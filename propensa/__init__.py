"""Next-month product propensities from a bank's event logs, computed on Spark."""

__version__ = "0.1.0"
