"""Job entry points. Each job takes a SparkSession and data locations, and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per raw input. ``warehouse`` is the directory of
stored tables. Reports read a table from the warehouse if it has been loaded, and otherwise cleanse
the raw input on the fly. If no warehouse is given, jobs that write tables create a new one under
``spark.checkpoint.dir``.
"""
