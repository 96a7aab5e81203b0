"""Content fingerprints of the landed source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.lineage import table_fingerprint as fingerprint
from signalworks.sources.tables import read_table

SOURCE_TABLES = [
    "page_views", "meter_minutes", "service_requests", "films", "ratings", "messages",
    "questions", "awards", "filing_facts", "quakes", "flights", "collisions",
]


def table_fingerprint(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """One row per source table: row count and an order-independent content fingerprint."""
    parts = [
        fingerprint(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "rows", "fingerprint")
        for name in (tables or SOURCE_TABLES)
    ]
    return reduce(DataFrame.unionByName, parts)
