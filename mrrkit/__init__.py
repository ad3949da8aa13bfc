"""Subscription revenue analytics on Spark DataFrames.

From raw billing tables (subscriptions, plans, invoices, payments and their
related records) the package computes gross, net and collected monthly
recurring revenue, classifies revenue movements, shows what was discounted or
left uncollected, and checks the inputs for freshness, uniqueness, valid
values and broken references.

Layout:

* ``mrrkit.sources``   raw table schemas, readers, view and table sinks
* ``mrrkit.functions`` column expressions for months and monthly amounts
* ``mrrkit.operators`` DataFrame -> DataFrame building blocks
* ``mrrkit.plans``     named jobs over a source location and the mart refresh
* ``mrrkit.streaming`` streaming and incremental upkeep of reports and tables
"""

__version__ = "0.1.0"
