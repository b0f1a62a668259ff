"""Predefined queries that run each job or analysis on the January 2018 ledger.

Every query takes a SparkSession and a folder with one ``<table>.parquet`` per input table, and
returns a DataFrame. Queries that write tables use a temporary warehouse and read the result back.

Where possible, a query has a ``*_SQL`` constant with an equivalent DuckDB reference query, written
for clarity rather than scale. The tests compare the two results.
"""
