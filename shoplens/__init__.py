"""shoplens: retail order analytics on Spark.

From a shopper table and an order-line feed the library computes sales
summaries, recency-frequency-monetary (RFM) segments, signup-cohort
retention and a random-forest churn model with its evaluation, and gathers
the results into one JSON report.

Layout:

* ``sources``   - fixed schemas, readers, ingest checks, CSV/JSON writers.
* ``functions`` - column expressions (rounding, calendar, scores, labels).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - end-to-end jobs that read a data folder and return a
  DataFrame; the MLlib churn forest and the report documents live here.
* ``streaming`` - Structured Streaming versions of ingest and running totals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
