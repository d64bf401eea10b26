"""stockledger: stock-statement analytics on Apache Spark.

Turns monthly stock statements delivered by many depots into a typed ledger,
matches each item to its company through a product catalog, and computes
stock values, growth, moving averages, turnover ratios, days sales of
inventory and a set of audit and planning reports.

Every operator is a lazy ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so the same code runs on a laptop and on a cluster.
Entry points that take a session and a folder of tables live in
:mod:`stockledger.plans.jobs`.
"""

__version__ = "0.1.0"
