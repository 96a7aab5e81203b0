"""Labelled message lines: parsing, normalisation, repeat groups, redaction, shape features and ledgers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalworks.operators.ordering import ordered_digest
from signalworks.sources.tables import read_table

LABELS = ("ham", "spam")
# Redaction patterns, applied case-insensitively in this order, with their tokens.
URL_PATTERN = r"https?://\S+|www\.\S+"
EMAIL_PATTERN = r"[\w.+-]+@[\w.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"(?<!\w)\+?\d[\d ()-]{6,}\d(?!\w)"
MONEY_PATTERN = r"[£$]\s?\d+([.,]\d+)?"
REDACTIONS = [
    (URL_PATTERN, "<URL>"),
    (EMAIL_PATTERN, "<EMAIL>"),
    (PHONE_PATTERN, "<PHONE>"),
    (MONEY_PATTERN, "<MONEY>"),
]
LABEL_WORD_PATTERN = r"\b(spam|ham)\b"
LABEL_WORD_MAX_SHARE = 0.01


def _java(pattern: str) -> str:
    """Case-insensitive pattern with Unicode character classes, as Python's ``re`` reads str patterns."""
    return "(?iU)" + pattern


def _nfkc_batch(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFKC")


def nfkc(col: Column) -> Column:
    """Unicode NFKC normalisation, vectorised over Arrow batches (Spark has no built-in for it)."""
    return pandas_udf(_nfkc_batch, "string")(col)


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each raw line split at its first tab into label and text, with validity; the raw line is kept."""
    m = read_table(spark, root, "messages")
    tab = F.instr(F.col("line"), "\t")
    label = F.when(tab > 0, F.expr("substring(line, 1, instr(line, '\t') - 1)")).otherwise(F.col("line"))
    text = F.when(tab > 0, F.expr("substring(line, instr(line, '\t') + 1)"))
    parsed = m.select("line_no", "batch_id", label.alias("label"), text.alias("text"), "line")
    valid = F.col("label").isin(*LABELS) & F.col("text").isNotNull() & (unicode_trim(F.col("text")) != "")
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def message_line_parse(spark: SparkSession, root: str) -> DataFrame:
    """Split each line at its first tab into label and text; flag lines with a known label and text."""
    return parsed_lines(spark, root).drop("line")


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines with the reason they were rejected."""
    p = parsed_lines(spark, root)
    reason = (
        F.when(F.col("text").isNull(), F.lit("no_tab"))
        .when(~F.col("label").isin(*LABELS), F.lit("unknown_label"))
        .otherwise(F.lit("empty_text"))
    )
    return p.filter(~F.col("valid")).select("line_no", "batch_id", "line", reason.alias("reason"))


def normalize_text(col: Column) -> Column:
    """NFKC, NUL characters removed, Unicode white-space runs to one space, trimmed."""
    no_nul = F.regexp_replace(nfkc(col), "\u0000", "")
    return F.trim(F.regexp_replace(no_nul, r"(?U)\s+", " "))


def message_normalize_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Normalised valid lines with a case-insensitive repeat group and the group's first line kept.

    The first line per group comes from an aggregation joined back, so a
    heavily repeated text is spread by the skew-aware join.
    """
    valid = message_line_parse(spark, root).filter("valid")
    norm = valid.select("line_no", "batch_id", "label", normalize_text(F.col("text")).alias("normalized"))
    norm = norm.withColumn("group_hash", F.sha2(F.lower("normalized"), 256))
    firsts = norm.groupBy("group_hash").agg(F.min("line_no").alias("_first"))
    return norm.join(firsts, "group_hash").select(
        "line_no", "label", "normalized", "group_hash", (F.col("line_no") == F.col("_first")).alias("keep")
    )


def redact(col: Column) -> tuple[Column, Column]:
    """Apply the redactions in order; returns (redacted text, number of inserted tokens)."""
    text, inserted = col, F.lit(0)
    for pattern, token in REDACTIONS:
        java = _java(pattern)
        inserted = inserted + F.regexp_count(text, F.lit(java))
        text = F.regexp_replace(text, java, token)
    return text, inserted


def text_shape(col: Column) -> list[Column]:
    """Length, white-space token count, digit and upper-case ratios."""
    length = F.length(col)
    digits = length - F.length(F.regexp_replace(col, r"(?U)\d", ""))
    uppers = length - F.length(F.regexp_replace(col, r"\p{Lu}", ""))
    trimmed = unicode_trim(col)
    tokens = F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"(?U)\s+")))
    denom = F.greatest(length, F.lit(1))
    return [
        length.cast("int").alias("length"),
        tokens.cast("int").alias("token_count"),
        (digits / denom).alias("digit_ratio"),
        (uppers / denom).alias("upper_ratio"),
    ]


def message_pii_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Redacted text of every valid line with its shape features and number of inserted tokens."""
    norm = message_normalize_dedup(spark, root)
    text, inserted = redact(F.col("normalized"))
    red = norm.select("line_no", text.alias("redacted"), inserted.cast("int").alias("pii_tokens"))
    return red.select("line_no", "redacted", *text_shape(F.col("redacted")), "pii_tokens")


def message_batch_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival batch: lines, parse outcome, repeats across batches, line range and content digest."""
    parsed = message_line_parse(spark, root)
    groups = message_normalize_dedup(spark, root).select("line_no", "keep")
    rows = parsed.join(groups, "line_no", "left")
    counts = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid") & ~F.col("keep")).alias("repeats"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    digests = ordered_digest(read_table(spark, root, "messages"), "batch_id", "line_no", "line", "\n")
    return counts.join(digests, "batch_id", "left")


def message_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Checks that redaction left no addresses and that label words are rare, before training."""
    red = message_pii_redaction(spark, root)
    agg = red.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("redacted").rlike(_java(URL_PATTERN))).alias("url_left"),
        F.count_if(F.col("redacted").rlike(_java(EMAIL_PATTERN))).alias("email_left"),
        F.count_if(F.col("redacted").rlike(_java(LABEL_WORD_PATTERN))).alias("label_word"),
    )
    def check(name: str, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), F.col(name).alias("rows_flagged"), passed.alias("passed"))

    checks = F.array(
        check("url_left", F.col("url_left") == 0),
        check("email_left", F.col("email_left") == 0),
        check("label_word", F.coalesce(F.try_divide(F.col("label_word"), F.col("rows")) < LABEL_WORD_MAX_SHARE, F.lit(True))),
    )
    return agg.select(F.inline(checks))


MESSAGE_LINE_PARSE_SQL = r"""
SELECT line_no, batch_id,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS label,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS text,
       coalesce(
         (CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END) IN ('ham', 'spam')
         AND strpos(line, chr(9)) > 0
         AND regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> '',
         false) AS valid
FROM messages
"""

MESSAGE_QUARANTINE_SQL = r"""
WITH p AS (SELECT line_no, batch_id, line, strpos(line, chr(9)) AS tab FROM messages)
SELECT line_no, batch_id, line,
       CASE WHEN coalesce(tab, 0) = 0 THEN 'no_tab' WHEN substr(line, 1, tab - 1) NOT IN ('ham', 'spam') THEN 'unknown_label' ELSE 'empty_text' END AS reason
FROM p
WHERE coalesce(tab, 0) = 0 OR substr(line, 1, tab - 1) NOT IN ('ham', 'spam')
   OR regexp_replace(substr(line, tab + 1), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') = ''
"""
