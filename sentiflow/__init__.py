"""sentiflow: product-review sentiment analytics on Apache Spark.

The package turns raw product reviews into a trained three-class sentiment
model, scores reviews in batch or as a stream, and answers the reporting
questions of a review dashboard.  Everything is expressed with the Spark
DataFrame API so that Catalyst plans it and the work scales out:

* ``functions``  -- Column expressions (text cleaning, labels, dates, display).
* ``operators``  -- DataFrame -> DataFrame building blocks (word-table joins,
  reports, features, sampling, neighbours, metrics).
* ``sources``    -- table, file, message and review-store readers and writers.
* ``plans``      -- end-to-end jobs that take a Spark session and a folder of
  tables and return a DataFrame.
* ``streaming``  -- Structured Streaming ingestion, scoring and live totals.
"""

__version__ = "0.1.0"
