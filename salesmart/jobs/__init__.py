"""Named queries: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the project tables as ``<name>.parquet``.
The functions only build plans; nothing runs until the caller acts on
the returned DataFrame, except where a job must write (sinks, catalog
tables, refreshes), which is said in its docstring.
"""
