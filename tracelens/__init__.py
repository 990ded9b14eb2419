"""tracelens: cluster workload-trace analytics on Apache Spark.

The library reads the six tables of a datacenter workload trace (machine,
attribute, job, task, constraint and resource-usage logs) into typed
DataFrames and answers operational questions about them as plain Spark
DataFrame plans.  Every analysis is a function from DataFrames to a
DataFrame; a matching ``*_job`` function reads the tables from a trace
folder, runs the analysis and, for the batch jobs, stores the result in the
keyed result store.

Sub-packages:

* ``tracelens.sources``   typed scans, schema catalog, ingest, validation,
  result store.
* ``tracelens.functions`` scalar helpers (exact decimal rounding, safe ratios).
* ``tracelens.operators`` reusable relational building blocks: state
  segments over event logs, interval sweep lines, point-in-interval counts,
  adjacent-pair transitions, global prefix sums and connected components.
* ``tracelens.plans``     the analyses themselves.
* ``tracelens.streaming`` Structured Streaming versions of the running
  counts and state tables.
"""

__version__ = "0.1.0"
