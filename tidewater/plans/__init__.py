"""Named queries: each takes a SparkSession and the folder holding the tables.

Every query reads the landed tables in that folder, ``<folder>/<table>.parquet``,
and returns a DataFrame without running it.
"""
