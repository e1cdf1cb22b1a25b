"""Clean, audit, summarise and forecast the daily orders of online shops with PySpark."""

__version__ = "0.1.0"
