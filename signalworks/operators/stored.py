"""Intermediate tables in the shared folder: lineage ends there and lost executors cost one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalworks.session import run_dir


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet to a fresh folder below ``spark.checkpoint.dir`` and read it back."""
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
