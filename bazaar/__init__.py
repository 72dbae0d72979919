"""Retail order analytics on Spark.

The package turns a web shop's stored tables (catalog, accounts, orders, order
lines and one escrow contract per order) and its raw inputs (uploaded catalog
CSV lines, JSON order requests, lifecycle events, account requests) into
DataFrames: validated imports, searches, order histories, the escrow state
machine, payouts and sales reports.

Layout:

* ``sources``   -- explicit table schemas, readers and writers (Parquet, CSV
  reports, JSON, JDBC).
* ``functions`` -- ``Column -> Column`` helpers (predicates, money, JSON).
* ``operators`` -- DataFrame-to-DataFrame transformations, one module per
  business area.
* ``plans``     -- end-to-end jobs that read the tables under a folder and
  return the result DataFrame (writing side outputs where the job requires).
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
