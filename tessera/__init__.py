"""tessera: business-data loads, checks, reports and rules as Spark jobs.

Four domains share one set of building blocks:

* ``tessera.sources``   -- typed table loading, CSV ingest and table sinks.
* ``tessera.functions`` -- column expressions (text parsing, dates, rounding,
  JSON objects, geodesy) that stay inside Spark's JVM code generation.
* ``tessera.operators`` -- DataFrame-to-DataFrame operators: dense keys,
  first-row-wins loads, constraint checks, ordered folds, spatial joins.
* ``tessera.plans``     -- the domain jobs (cars, cafes, workforce, delivery,
  payments), each a function of DataFrames plus a thin reader that loads
  the tables from a directory.
* ``tessera.streaming`` -- Structured Streaming versions of the change-driven
  jobs (rate history, current order status, visitor log ingest).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
