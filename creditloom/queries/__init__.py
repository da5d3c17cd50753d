"""All jobs and reports, configured for the 2023-2024 loan book.

Each function takes a SparkSession and a directory of Parquet tables and returns a DataFrame. Functions that write
data use a new workspace under ``spark.checkpoint.dir``.
"""
