"""Traffic reports and failed-login detection for web access logs, built on PySpark."""

__version__ = "0.2.0"
