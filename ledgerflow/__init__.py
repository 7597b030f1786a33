"""ledgerflow: invoice and organization-balance analytics on Apache Spark.

Raw invoice and organization text is typed into staged tables, converted to
USD, and turned into a running daily balance per organization, an
organization dimension, balance-move alerts, data-quality checks and load
monitoring.  Every operator is a function from DataFrames to a DataFrame made
of built-in Spark expressions, so the same code runs locally and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
