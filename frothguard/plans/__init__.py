"""Query-level jobs: each reads the plant tables from a folder and returns a DataFrame.

Every job function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet dataset per table, and returns a lazy DataFrame whose work grows with
the tables.
"""
