"""Small column helpers shared by the operators."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def stack_rows(names: Sequence[str], rows: Sequence[Sequence]) -> Column:
    """A generator turning each input row into ``len(rows)`` output rows
    with the given column names (an unpivot without a shuffle)."""
    return F.inline(F.array(*[
        F.struct(*[as_col(v).alias(n) for n, v in zip(names, row)]) for row in rows]))


def round_half_even(col: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals the way NumPy does: scale
    by 10^places in doubles, round to the nearest integer (ties to even)
    and scale back."""
    scale = F.lit(float(10 ** places))
    return F.rint(col * scale) / scale


def utc_text(ts: Column, fmt: str, session_tz: str | None) -> Column:
    """Format a timestamp as UTC wall-clock text whatever the session time
    zone (``date_format`` renders in the session zone)."""
    if session_tz in (None, "UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.date_format(ts, fmt)
    return F.date_format(F.to_utc_timestamp(ts, session_tz), fmt)


def session_tz(df) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")


def materialize(df):
    """Cut the lineage of a frame that several passes read: write it once
    to the reliable checkpoint folder (``spark.checkpoint.dir``) and read
    the copy back, so upstream scans and shuffles (such as deduplicating
    the ledger) run once instead of once per pass, and a lost executor
    re-reads files instead of recomputing the whole lineage."""
    from riskloom.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
