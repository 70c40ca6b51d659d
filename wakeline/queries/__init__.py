"""Predefined jobs and reports for the ``works`` database, each a function taking ``(spark, folder)``.

``folder`` holds the database's Parquet extracts and is never modified: jobs that write use a new
warehouse in the session's shared folder and return what they wrote. Queries that can be expressed
in plain SQL have a matching DuckDB SQL constant, and the tests compare the two results.
"""
