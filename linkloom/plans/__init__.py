"""Ready-made jobs over a data folder: each takes ``(spark, base, ...)`` and returns a DataFrame.

``base`` is a folder holding the tables as ``<name>.parquet``.
"""
