"""ledgerlint: cleaning and quality monitoring of bank transaction data on Spark.

The library lands raw transaction batches, keeps the latest version of each
transaction, routes rows into clean and quarantined sets by declarative rules,
loads them incrementally, checks tables against expectation suites and keeps
queryable audit tables of every run.  Everything is expressed as DataFrame
operations so that Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
