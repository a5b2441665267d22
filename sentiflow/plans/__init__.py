"""End-to-end jobs: each takes a Spark session and a folder of tables and returns a DataFrame.

Jobs that have an exact SQL statement of their result carry it as a
module-level ``*_SQL`` constant next to the job (DuckDB dialect, over views
named after the tables); the tests compare the two.
"""
