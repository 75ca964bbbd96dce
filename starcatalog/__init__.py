"""starcatalog: turn a raw catalog of films and series into an analysis-ready star schema.

Every operator is a function from DataFrames to DataFrames built from built-in Spark
expressions, so the same job runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
