"""Jobs bound to landed source tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one ``<table>.parquet`` per source. Each job
module also carries reference SQL for its exact outputs, written for DuckDB
over views named after the source tables.
"""
