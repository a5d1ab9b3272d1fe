"""orderlens: a PySpark engine for auditing and analysing sales data at scale.

Given an orders table and an order-lines table (and, optionally, the raw CSV
extract files they were loaded from), orderlens profiles and cleans the data,
checks keys and cross-table references, reconciles order totals with their
lines, finds calendar gaps and abnormal months, tells a partial data load from a
real change in sales, and computes revenue, ticket, cancellation, price and
volume metrics.

Every operator is a lazy function from DataFrames to a DataFrame built from
Spark built-ins, so Catalyst plans, prunes and pushes down the whole job.

Packages:

- ``orderlens.functions``: column expressions (dates, money, text, statistics).
- ``orderlens.sources``: table loaders, raw-extract parsing, catalog writes,
  incremental merges and load manifests.
- ``orderlens.operators``: cleaning, profiling, integrity, metrics, time series,
  load timeliness and approximate aggregates.
- ``orderlens.plans``: complete jobs that take a data folder and return a result.
- ``orderlens.streaming``: Structured Streaming versions of the monitoring jobs.
"""

__version__ = "0.1.0"
