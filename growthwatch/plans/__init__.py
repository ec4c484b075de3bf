"""Batch jobs. Each takes a SparkSession and a source and returns its result as a DataFrame.

Each module has a companion `<module>_sql.py` with equivalent DuckDB queries for the default
parameters. The tests validate the job output against these reference queries.
"""
