"""Jobs over a folder of stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Where plain SQL can state what a job returns, the module holds that SQL as a constant beside
the job (DuckDB dialect, tables as views named after the Parquet files); the tests compare them.
"""
