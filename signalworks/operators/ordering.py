"""Whole-table order without a single-partition window.

A window with no partition key runs in one task. These helpers cut the
order key into fixed-width ranges, work within each range in parallel and
carry a small per-range summary forward.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from signalworks.operators.stored import stored

DEFAULT_BUCKET_WIDTH = 1 << 20


def prior_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add the greatest ``value_col`` over rows with a strictly smaller ``order_col``.

    ``order_col`` must be a unique integer. Each range of ``bucket_width``
    order values is one window partition; the per-range maxima (one row per
    range) are combined by a running maximum over ranges.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    tagged = df.withColumn("_range", bucket)
    per_range = tagged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    carried = per_range.select(
        "_range",
        F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_range"),
    )
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.withColumn("_within", F.max(value_col).over(within)).join(carried, "_range", "left")
    return out.withColumn(out_col, F.greatest("_within", "_before_range")).drop("_range", "_within", "_before_range")


def ordered_digest(df: DataFrame, group_col: str, order_col: str, text_col: str, sep: str, out_col: str = "digest") -> DataFrame:
    """Lower-case hex SHA-256 per group of the group's texts in ``order_col`` order joined by ``sep``.

    A SHA-256 over a sequence cannot be merged from parts, so each group is
    hashed in one task; rows stream through the hash in sorted order and
    only the running hash state is held, never the whole group.
    """
    key_type = df.schema[group_col].dataType
    schema = T.StructType([T.StructField(group_col, key_type), T.StructField(out_col, T.StringType())])
    arrow_key = to_arrow_type(key_type)
    sep_bytes = sep.encode("utf-8")

    def emit(groups, digests):
        return pa.RecordBatch.from_arrays([pa.array(groups, arrow_key), pa.array(digests, pa.string())], names=[group_col, out_col])

    def digest_partition(batches):
        current = None
        hasher = None
        started = False
        groups, digests = [], []
        for batch in batches:
            keys = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            start = 0
            n = len(keys)
            while start < n:
                key = keys[start]
                end = start
                while end < n and keys[end] == key:
                    end += 1
                if hasher is None or key != current:
                    if hasher is not None:
                        groups.append(current)
                        digests.append(hasher.hexdigest())
                    current, hasher, started = key, hashlib.sha256(), False
                chunk = sep.join("" if t is None else t for t in texts[start:end]).encode("utf-8")
                if started:
                    hasher.update(sep_bytes)
                hasher.update(chunk)
                started = True
                start = end
            if len(groups) >= 4096:
                yield emit(groups, digests)
                groups, digests = [], []
        if hasher is not None:
            groups.append(current)
            digests.append(hasher.hexdigest())
        if groups:
            yield emit(groups, digests)

    return (
        df.select(F.col(group_col), F.col(text_col).cast("string").alias("_text"), F.col(order_col).alias("_order"))
        .repartition(group_col)
        .sortWithinPartitions(group_col, "_order")
        .select(group_col, "_text")
        .mapInArrow(digest_partition, schema)
    )


def bucketed_row_number(df, by: list[str], order_cols: list[str], bucket, out_col: str = "position") -> DataFrame:
    """``row_number() over (partition by by order by order_cols)`` without one task per group.

    ``bucket`` is a column that is non-decreasing in the order (for example
    the day of a timestamp). Rows are numbered within each (group, bucket);
    the counts of earlier buckets of the same group, from a small
    (group, bucket) table, are added as offsets.
    """
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        *by,
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(*order_cols))
    return (
        tagged.withColumn("_rn", within)
        .join(offsets, [*by, "_bucket"], "left")
        .withColumn(out_col, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def time_split(df: DataFrame, order_cols: list[str], day, train: float, calibration: float) -> DataFrame:
    """Ordered split: first ``train`` share, next ``calibration`` share, the rest test; no global sort task."""
    ranked = bucketed_row_number(df, [], order_cols, day, "_pos")
    total = df.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    j = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    split = (
        F.when(F.col("_pos") <= F.floor(F.lit(train) * F.col("_n")), F.lit("train"))
        .when(F.col("_pos") <= F.floor(F.lit(train + calibration) * F.col("_n")), F.lit("calibration"))
        .otherwise(F.lit("test"))
    )
    return j.withColumn("split", split).drop("_one", "_pos", "_n")


def rank_counts(df: DataFrame, value: str, bins: int = 1 << 16) -> DataFrame:
    """Per row: rows with a strictly smaller ``value`` (``_below``), rows tied with it (``_ties``) and all rows (``_n``).

    Values are first counted per distinct value; distinct values are cut into
    ``bins`` equal-width ranges between the minimum and maximum, each range is
    a window partition, and per-range totals (one row per range) carry the
    offsets. Nulls get no counts.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    span = counts.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.sum("_ties").alias("_n")).withColumn("_one", F.lit(1))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    tagged = counts.withColumn("_one", F.lit(1)).join(F.broadcast(span), "_one").withColumn(
        "_range", F.when(width > 0, F.least(F.floor((F.col(value) - F.col("_lo")) / width), F.lit(bins - 1))).otherwise(F.lit(0)).cast("long")
    )
    per_range = tagged.groupBy("_range").agg(F.sum("_ties").alias("_range_n"))
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.withColumn("_prior", F.coalesce(F.sum("_ties").over(within), F.lit(0))).join(offsets, "_range")
    table = ranked.select(value, (F.col("_offset") + F.col("_prior")).alias("_below"), "_ties", "_n")
    return df.join(table, value, "left")


def with_sums_before(df: DataFrame, by: list[str], value: str, columns: list[str], ranges: int = 1 << 12) -> DataFrame:
    """Add ``before_<column>`` (its sum over the group's rows with a smaller ``value``) and ``total_<column>`` (over the group).

    For tables with one row per group and numeric, non-null ``value``. No group is
    sorted in one task: its values are cut into ranges that are narrow near the
    group's smallest value and widen with the distance from it, so a few extreme
    values don't push the rest into one range. A group has at most 14 x
    ``ranges`` of them; only their sums are added up in one place. Null keys
    form a group of their own. The table is stored first, as the plan reads it several times.
    """
    df = stored(df.sparkSession, df, "sums")
    number = F.col(value).cast("double")
    finite = F.when(F.abs(number) < float("inf"), number)
    grouped = df.withColumn("_group", F.struct(F.lit(0), *by))
    spans = grouped.groupBy("_group").agg(F.min(finite).alias("_low"), F.max(finite).alias("_high"))
    place = F.try_divide(number - F.col("_low"), F.col("_high") - F.col("_low"))
    position = F.floor(F.log1p(place * (1 << 20)) * ranges)
    ranged = grouped.join(spans, "_group").withColumn(
        "_range", F.when(F.isnan(number), F.lit((1 << 63) - 1)).otherwise(F.coalesce(position, F.lit(-1)))
    )
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_group", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    sums = ranged.groupBy("_group", "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns]).select(
        "_group", "_range",
        *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), none).alias(f"_earlier_{c}") for c in columns],
        *[F.sum(f"_sum_{c}").over(Window.partitionBy("_group")).alias(f"total_{c}") for c in columns],
    )
    return ranged.join(sums, ["_group", "_range"]).select(
        *df.columns,
        *[(F.col(f"_earlier_{c}") + F.coalesce(F.sum(c).over(within), none)).alias(f"before_{c}") for c in columns],
        *[f"total_{c}" for c in columns],
    )
