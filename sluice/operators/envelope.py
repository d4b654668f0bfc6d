"""The record envelope every job carries from its source to its sinks.

Columns: ``message`` (payload, any type), ``collect_time`` (epoch ms),
``collect_ip`` (collecting node), ``eqpt_ip`` (data source address),
``collect_expmatch`` (match flag, starts true) and the internal ``_error``
(null while the record is accepted). Other columns of the input are carried
along untouched, so keys such as ``line_id`` survive every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_FIELDS = ["message", "collect_time", "collect_ip", "eqpt_ip", "collect_expmatch"]


def _expr(value, default=None) -> Column:
    if value is None:
        return F.lit(default)
    if isinstance(value, Column):
        return value
    return F.col(value)


def envelope(
    df: DataFrame,
    message,
    collect_time=None,
    collect_ip=None,
    eqpt_ip=None,
) -> DataFrame:
    """Wrap records in the envelope.

    Each argument is a column name or a Column. ``collect_time`` may be a
    timestamp (converted to epoch milliseconds) or a number already in ms; a
    collect time is always taken from the data so that replays are stable.
    """
    time_col = _expr(collect_time)
    return df.withColumns(
        {
            "message": _expr(message),
            "collect_time": _epoch_ms(time_col, df, collect_time),
            "collect_ip": _expr(collect_ip).cast("string"),
            "eqpt_ip": _expr(eqpt_ip).cast("string"),
            "collect_expmatch": F.lit(True),
            "_error": F.lit(None).cast("string"),
        }
    )


def _epoch_ms(time_col: Column, df: DataFrame, given) -> Column:
    """Epoch milliseconds from a timestamp column, or a number already in ms."""
    if given is None:
        return F.lit(None).cast("long")
    dtype = df.select(time_col).schema[0].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz", "date"):
        return F.unix_millis(time_col.cast("timestamp"))
    return time_col.cast("long")


def apply_key_prefix(prefix: str) -> dict[str, str]:
    """Serialised key names for a key prefix.

    The prefix is trimmed and applies to the message and collect-time keys
    only. It is applied when a record is serialised, never to the columns, so
    filters and table sinks always see the plain ``message``.
    """
    p = (prefix or "").strip()
    return {
        "message": f"{p}message",
        "collect_time": f"{p}collect_time",
        "collect_ip": "collect_ip",
        "eqpt_ip": "eqpt_ip",
        "collect_expmatch": "collect_expmatch",
    }
