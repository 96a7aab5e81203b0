"""Row contracts: rule evaluation, quarantine, ordered de-duplication and gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rule = tuple[str, Column]
"""A named rule and the condition a good row satisfies. A null condition fails."""


def _fails(ok: Column) -> Column:
    return ~F.coalesce(ok, F.lit(False))


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule, in order, that a row breaks; null if it breaks none."""
    expr = None
    for name, ok in rules:
        expr = F.when(_fails(ok), F.lit(name)) if expr is None else expr.when(_fails(ok), F.lit(name))
    return expr


def all_failed_rules(rules: Sequence[Rule], sep: str = "|") -> Column:
    """Every broken rule's name joined in rule order; null if the row breaks none."""
    joined = F.concat_ws(sep, *[F.when(_fails(ok), F.lit(name)) for name, ok in rules])
    return F.nullif(joined, F.lit(""))


def split_by_reason(df: DataFrame, reason_col: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows (reason null) and rejected rows (reason set)."""
    return df.filter(F.col(reason_col).isNull()), df.filter(F.col(reason_col).isNotNull())


def delivery_rank(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    """1 for the first row of each key in the given order, 2 for the next, and so on."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count_col: str | None = None) -> DataFrame:
    """One row per key: the first in ``order_by`` (give a unique tie-breaker).

    ``count_col`` adds the number of rows the key had.
    """
    w = Window.partitionBy(*keys)
    out = df.withColumn("_rank", F.row_number().over(w.orderBy(*order_by)))
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(w).cast("int"))
    return out.filter(F.col("_rank") == 1).drop("_rank")


def gate_rows(checks: Sequence[tuple[str, Column, Column]], source: DataFrame) -> DataFrame:
    """Evaluate checks of one grain in a single aggregation.

    ``checks`` holds (name, passed, detail) where both are aggregate
    expressions over ``source``. Returns one row per check.
    """
    structs = [
        F.struct(F.lit(name).alias("check_name"), F.coalesce(passed, F.lit(False)).alias("passed"), detail.cast("string").alias("detail"))
        for name, passed, detail in checks
    ]
    return source.agg(F.array(*structs).alias("_checks")).select(F.inline("_checks"))


def gates_passed(gates: DataFrame) -> bool:
    """True when every gate passed. Gate tables hold one row per check."""
    row = gates.agg(F.bool_and("passed").alias("ok"), F.count(F.lit(1)).alias("n")).first()
    return bool(row["ok"]) and row["n"] > 0
