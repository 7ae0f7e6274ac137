"""tradelake: Spark jobs for a trade-promotion planning lake.

The package loads, checks and reshapes the data of a promotion-planning
system: catalog-driven full and change-stamp extraction, type
normalisation, count reconciliation and load audits, replication,
archiving and retention, JSON message streams, keyed and scenario merges,
and planning marts (baselines, promotion parameters, rolling volumes).

Every job is a plain function from DataFrames (or table paths) to a
DataFrame, built on the DataFrame, SQL and Structured Streaming APIs.
Scheduling is left to the caller.
"""

__all__ = ["session"]
