"""lendwise: loan-portfolio analytics on Spark DataFrames.

The package cleans raw loan tables, attaches risk-free rates by an as-of lookup,
derives each loan's realized internal rate of return, builds cost-weighted
default models with Spark MLlib and evaluates approval strategies on later
loans. Every operator takes and returns DataFrames, so loan-level work stays on
the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
