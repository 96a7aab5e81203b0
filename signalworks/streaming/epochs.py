"""Epoch-partitioned logs written from ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that one task writes to a folder of the log, about.
ROWS_PER_FILE = 1 << 20


def write_epoch(df: DataFrame, base: str, epoch: int, partition_by: list[str] | None = None, rows: int | None = 0) -> None:
    """Write one batch's rows under ``base`` as partition ``epoch``, replacing that epoch if written before.

    ``rows`` is the size of the batch. A folder of a large batch is written by several tasks.
    With None, every task writes its own rows: that saves an exchange where ``partition_by`` has few values.
    """
    out = df.withColumn("epoch", F.lit(int(epoch)).cast("long"))
    if partition_by and rows is not None:
        files = 1 + rows // ROWS_PER_FILE
        out = out.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(files)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch", *(partition_by or []))
        .parquet(base)
    )


def _exists(spark: SparkSession, base: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_log(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All epochs written so far (an empty frame of ``schema`` plus ``epoch`` before the first write)."""
    if not _exists(spark, base):
        # The limit tells Spark that the frame is empty, so that it drops joins with it.
        return spark.createDataFrame([], schema + ", epoch long").limit(0)
    return spark.read.parquet(base)


def read_before(spark: SparkSession, base: str, epoch: int, schema: str) -> DataFrame:
    """Rows written by epochs before ``epoch``: the only state a batch relies on."""
    return read_log(spark, base, schema).filter(F.col("epoch") < F.lit(int(epoch)))
