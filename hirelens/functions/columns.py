"""Column expressions shared by many operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def score(value: str | Column = "value", decimals: str | Column = "value_decimals") -> Column:
    """Feedback score: the raw integer value scaled by 10^decimals, as a double."""
    value = F.col(value) if isinstance(value, str) else value
    decimals = F.col(decimals) if isinstance(decimals, str) else decimals
    return value.cast("double") / F.pow(F.lit(10.0), decimals.cast("double"))


def ord_col(block: str = "block_number", index: str = "log_index") -> Column:
    """Event order: block number, then position of the log in its block."""
    return F.struct(F.col(block).alias("b"), F.col(index).alias("i"))


def ts_literal(value) -> Column:
    """A timestamp from a string, datetime or Column; strings without a zone are read as UTC.

    The result does not depend on the session time zone.
    """
    if isinstance(value, Column):
        return value
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return F.lit(value)
    text = str(value).strip().replace(" ", "T", 1)
    if not (text.endswith("Z") or "+" in text[10:] or "-" in text[10:]):
        text += "Z"
    return F.lit(text).cast("timestamp")


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> Column:
    """A timestamp rendered as UTC wall time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding ``ts``."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour)).cast("bigint") * F.lit(hour))
