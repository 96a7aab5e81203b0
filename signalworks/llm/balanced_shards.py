"""Contiguous shards of near-equal byte size, for training jobs that read a corpus in parallel.

The rows keep the order in which Spark reads them. Each input partition adds up
its own sizes, prefix sums over the partition totals give every row its first
byte in the whole corpus, and the corpus is cut into equal parts there. No step
groups rows by a value, so no key or copied text can make one task large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

#: Bytes that a row costs beside its text.
ROW_BYTES = 8


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, plus the cost of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def with_shards(spark: SparkSession, rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """``rows`` with their ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    A row belongs to the shard in which its middle byte falls, so a shard
    misses its equal part by at most half a row at either end. Sizes that are
    null or negative count as 0. Nulls elsewhere and repeated rows change
    nothing; an empty table gives an empty result. Columns of ``rows`` named
    ``size``, ``shard`` or ``slot`` are replaced. Only the columns in ``rows``
    are moved: leave out the texts where the places alone are needed.
    """
    counted = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    others = [name for name in rows.columns if name.lower() not in ("size", "shard", "slot")]
    # Stored first, so that a task that runs again can't deal its rows differently.
    read = stored(spark, rows.select(
        F.struct(counted.alias("size"), *[F.col(f"`{name}`") for name in others]).alias("row"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
    ), "shard-rows")
    totals = read.groupBy("part").agg(F.sum("row.size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "part",
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("bytes", "rows")],
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )

    def placed(source: DataFrame) -> DataFrame:
        inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        # One short row for each input partition, so its size is bounded by the number of tasks.
        summed = source.withColumn("inside", F.coalesce(F.sum("row.size").over(inside), F.lit(0))).withColumn(
            "number", F.row_number().over(Window.partitionBy("part").orderBy("place"))
        ).join(F.broadcast(bases), "part")
        middle = 2 * (F.col("bytes_before") + F.col("inside")) + F.col("row.size")
        target = F.greatest("all_bytes", F.lit(1)) * 2
        shard = F.least(F.floor(middle.cast("decimal(30,0)") * shards / target), F.lit(shards - 1))
        return summed.select("row", shard.cast("int").alias("shard"), (F.col("rows_before") + F.col("number") - 1).alias("number"))

    narrow = read.select(F.struct("row.size").alias("row"), "part", "place")
    starts = placed(narrow).groupBy("shard").agg(F.min("number").alias("first"))
    return placed(read).join(F.broadcast(starts), "shard").select(
        *[F.col(f"row.`{name}`") for name in others], "row.size", "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every landed document, with a checksum of its text."""
    documents = read_table(spark, root, "documents")
    text = F.col("text").cast("string")
    checksum = F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
    rows = documents.select(F.col("doc_id").cast("long"), checksum.alias("text_crc32"), text_size(text).alias("size"))
    return with_shards(spark, rows, F.col("size"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
