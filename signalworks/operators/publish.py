"""Writing data-product layers and reading them back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from signalworks.operators.contracts import gate_rows, gates_passed
from signalworks.operators.stored import stored


def write_layer(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write one layer as Parquet and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_layers(layers: Mapping[str, DataFrame], base: str) -> dict[str, str]:
    """Write each named layer below ``base``; returns name -> path."""
    return {name: write_layer(df, f"{base}/{name}") for name, df in layers.items()}


def publish_checked(spark: SparkSession, frame: DataFrame, base: str, name: str, checks: Sequence[tuple[str, Column, Column]]) -> dict[str, str]:
    """Publish ``frame`` as layer ``name`` only if it passes every check; returns the paths of what was written.

    The table is computed once into the working folder and checked there, so a
    table that fails never appears below ``base``. The outcome of each check is
    always written, as layer ``gates``.
    """
    return publish_passed(spark, stored(spark, frame, f"{name}-candidate"), base, name, checks)


def publish_passed(spark: SparkSession, candidate: DataFrame, base: str, name: str, checks: Sequence[tuple[str, Column, Column]]) -> dict[str, str]:
    """Like ``publish_checked``, for a ``candidate`` that is read straight from a stored table."""
    paths = write_layers({"gates": gate_rows(checks, candidate)}, base)
    if gates_passed(spark.read.parquet(paths["gates"])):
        paths.update(write_layers({name: candidate}, base))
    return paths


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish(spark: SparkSession, layers: Mapping[str, DataFrame], base: str, main: str) -> DataFrame:
    """Write every layer below ``base`` and return the ``main`` layer read back (short lineage)."""
    paths = write_layers(layers, base)
    return read_layer(spark, paths[main])


def one_row(spark: SparkSession, values: Mapping[str, float], ddl_type: str = "double") -> DataFrame:
    """A one-row table of named parameters (thresholds, model constants) for a report layer."""
    schema = ", ".join(f"{k} {ddl_type}" for k in values)
    return spark.createDataFrame([tuple(float(v) for v in values.values())], schema)
