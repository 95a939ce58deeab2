"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that write (imports,
ingests, quarantines) write under the session's shared checkpoint folder.
"""
