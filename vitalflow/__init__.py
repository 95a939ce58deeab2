"""vitalflow: Spark-native analytics for health and wearable time series.

The library imports XML health exports and webhook payloads for many subjects at once,
keeps a typed store of samples and workouts, cleans sleep intervals, merges incremental
updates in batch or with Structured Streaming, and answers daily, weekly, monthly and
yearly reports as DataFrames.

Layers:

* ``functions``  Column expressions (parsing, rounding, periods, JSON quantities).
* ``sources``    Table readers, raw export and payload flattening, the partitioned store.
* ``operators``  DataFrame-to-DataFrame building blocks (filters, sleep cleaning, merges).
* ``plans``      Named jobs of the form ``job(spark, tables_dir)`` returning a DataFrame.
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
