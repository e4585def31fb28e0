"""Named queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries use the default analysis window. Those that publish output or persist state write to a new directory
under ``spark.checkpoint.dir``; to choose the location, call the job in ``tillscope.plans`` or
``tillscope.streaming`` instead.

Each module has a matching ``*_sql`` module with reference implementations in DuckDB SQL, which are not
designed to scale. The tests compare the Spark and DuckDB results.
"""
