"""Rejection, tagging and range filters.

A rejected record is not dropped at once: ``_error`` records the first rule it
broke, so the hourly input counts still see it and the sinks leave it out
(``accepted`` / ``split_rejects``). Every rule is a plain Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import MAX_RECORD_BYTES, is_blank


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reject_when(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark rows where ``condition`` holds as rejected, unless already rejected."""
    if "_error" not in df.columns:
        df = df.withColumn("_error", F.lit(None).cast("string"))
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumn("_error", F.coalesce(F.col("_error"), F.when(cond, F.lit(reason))))


def drop_blank(df: DataFrame, text="message", reason: str = "blank") -> DataFrame:
    """Reject text that is empty after removing all Unicode white space."""
    return reject_when(df, is_blank(_col(text)), reason)


def limit_size(df: DataFrame, size: Column, max_bytes: int = MAX_RECORD_BYTES,
               reason: str = "oversize") -> DataFrame:
    """Reject records whose size in bytes (a Column) exceeds ``max_bytes``."""
    return reject_when(df, size > F.lit(max_bytes), reason)


def regex_tag(df: DataFrame, pattern: str, negate: bool = False, text="message") -> DataFrame:
    """Set ``collect_expmatch`` to (unanchored match) XOR negate.

    A later tag overwrites an earlier one. Non-text payloads keep their flag.
    """
    t = _col(text)
    matched = F.coalesce(t.rlike(pattern), F.lit(False))
    flag = ~matched if negate else matched
    if "collect_expmatch" in df.columns:
        return df.withColumn("collect_expmatch", F.when(t.isNull(), F.col("collect_expmatch")).otherwise(flag))
    return df.withColumn("collect_expmatch", flag)


def regex_discard(df: DataFrame, pattern: str, negate: bool = False, text="message",
                  reason: str = "discarded") -> DataFrame:
    """Reject records where (unanchored match) XOR negate; the flag is untouched.

    With ``negate`` only matching records are kept.
    """
    t = _col(text)
    matched = F.coalesce(t.rlike(pattern), F.lit(False))
    return reject_when(df, ~matched if negate else matched, reason)


def contains_discard(df: DataFrame, needle: str, text="message", reason: str = "discarded") -> DataFrame:
    """Reject records whose text contains a literal substring."""
    return reject_when(df, F.contains(_col(text), F.lit(needle)), reason)


def accepted(df: DataFrame) -> DataFrame:
    """Records no rule rejected."""
    return df.filter(F.col("_error").isNull())


def rejected(df: DataFrame) -> DataFrame:
    """Rejected records with their reason in ``_error``."""
    return df.filter(F.col("_error").isNotNull())


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): two filters over one plan; persist upstream when both are written."""
    return accepted(df), rejected(df)


def range_slice(df: DataFrame, key, lo, hi, closed: bool = True) -> DataFrame:
    """Rows with ``lo <= key <= hi`` (closed) or ``lo <= key < hi`` (half-open).

    A plain comparison on a source column, so Catalyst pushes it into the scan.
    """
    return df.filter(in_range(key, lo, hi, closed))


def in_range(key, lo, hi, closed: bool = True) -> Column:
    k = _col(key)
    upper = k <= F.lit(hi) if closed else k < F.lit(hi)
    return (k >= F.lit(lo)) & upper
