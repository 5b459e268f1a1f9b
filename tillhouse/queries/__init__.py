"""Predefined queries: functions that take `(spark, data_dir)`, read the raw tables and return a DataFrame.

Queries only wire the readers to the library's operators and jobs. Those that write tables use a new directory under
`spark.checkpoint.dir` unless `root` is given. The `sql` directory has plain SQL equivalents for most queries.
"""
