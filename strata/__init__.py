"""strata: a daily layered (bronze, silver, gold) customer-and-order pipeline on Spark.

Every stage is a DataFrame function that Spark plans and runs; I/O happens only at
the edges (``strata.sources`` and ``strata.operators.sinks``).
"""

__all__ = ["config", "schemas"]
