"""Ready-made jobs.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
standard tables stored as ``<folder>/<table>.parquet`` and returns the result
of one analysis.  Jobs that write (topics, archives, models, streams) put
their output under the session's shared checkpoint folder and return what
they wrote, read back.
"""
