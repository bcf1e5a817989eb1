"""Retail event analytics on Spark.

Raw JSON retail events are landed in an envelope table, shredded into typed
bronze tables, refined into a gold customer dimension and sales fact, and
reported on; the package also audits the generation configuration, merges
customer status changes, runs the same refresh as Structured Streaming jobs,
forecasts revenue, classifies segments, labels review sentiment and runs
caller-supplied models over files. Every operator is a function from
DataFrames to a DataFrame; ``tillroll.plans.jobs`` wires them to tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
