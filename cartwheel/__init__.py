"""cartwheel: customer and commerce analytics as Spark DataFrame jobs.

The package is organised by what the code does:

* ``sources``   – declared table schemas, Parquet and CSV readers, shared work folders.
* ``functions`` – column expressions (bands, elapsed time, money, literal parsing, hashing).
* ``operators`` – reusable DataFrame operators (dedup, value counts, modes, quantile bins,
  profiling, statistical tests).
* ``ml``        – feature encoders, model fitting, tuning and evaluation on ``pyspark.ml``.
* ``plans``     – the analyses themselves: sales, customer 360, clickstream reports, churn,
  RFM, experiments, households and fares.
* ``streaming`` – Structured Streaming jobs and idempotent table writers.
"""

__all__ = ["session"]
